"""Spark jobs. Each reads input tables from a directory, composes operators and returns a DataFrame.

Every job is called as `job(spark, data_dir)`. Jobs that write output also accept `out_dir`, which defaults
to a new directory under `spark.checkpoint.dir`. Rerunning a job with the same `out_dir` is safe.

Each `<name>_sql` module is a plain DuckDB SQL reference implementation of `<name>`, used by the tests.
"""
