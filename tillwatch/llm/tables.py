"""Corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.tables import conform_to_schema, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": None,
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string",
    "url_labels": "url string, blocked int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its schema, if declared. `benchmark` has `text` and an `item_id` of any type."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform_to_schema(df, SCHEMAS[name], source=name) if SCHEMAS[name] else df
