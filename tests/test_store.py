"""Tests for atomic table writes and scratch data in the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tillwatch.session import run_concurrently
from tillwatch.sources import files, store
from tillwatch.sources.records import collect_small, create_small_df
from tillwatch.sources.store import Table
from tillwatch.sources.workspace import materialise, scratch_scope, get_shared_folder


def make_key_value_df(spark, *records):
    return create_small_df(spark, records, "key int, value string")


def test_upsert_replaces_all_rows_for_matching_keys(spark, out_dir):
    table = Table(spark, out_dir, key=["key"])
    initial_df = table.replace(make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c")))
    table.add(make_key_value_df(spark, (1, "d"), (3, "e")))
    table.add(make_key_value_df(spark, (3, "f"), (3, None)))
    expected = {(1, "d"), (2, "c"), (3, "f"), (3, None)}
    assert set(table.read().collect()) == set(table.compact().collect()) == expected
    assert initial_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = Table(spark, out_dir)
    table.replace(make_key_value_df(spark, (1, "a")))
    failing_df = spark.range(8).select(
        lit(2).alias("key"), expr("if(id = 7, raise_error('lost'), 'b') AS value")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert table.read().collect() == [(1, "a")]
    assert table.replace(make_key_value_df(spark, (3, "c"))).collect() == [(3, "c")]


def test_replayed_batch_is_idempotent_and_excluded_from_read_before(spark, out_dir):
    table = Table(spark, out_dir)
    batch_df = make_key_value_df(spark, (1, "a"))
    assert table.read_before(0, like=batch_df).count() == 0
    for batch_id in (0, 1, 1):
        table.add(batch_df, batch_id)
    assert (table.read().count(), table.read_before(1, like=batch_df).count()) == (2, 1)


@pytest.mark.parametrize("key", [(), ["key"]])
def test_adding_batches_compacts_folders_and_lists_only_commit_markers(
    spark, out_dir, monkeypatch, key
):
    monkeypatch.setattr(store, "PARTS_PER_TIER", 3)
    table = Table(spark, out_dir, key)
    original_find = files.find
    patterns = []
    table.replace(make_key_value_df(spark, (-1, "base")))
    monkeypatch.setattr(
        files, "find", lambda *args: patterns.append(args[-1]) or original_find(*args)
    )
    for batch_id in range(13):
        table.add(make_key_value_df(spark, (batch_id % 5, str(batch_id))), batch_id)
    expected_batch_ids = range(8, 13) if key else range(13)
    assert sorted(table.read().collect()) == sorted(
        [(-1, "base"), *((n % 5, str(n)) for n in expected_batch_ids)]
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4
    assert set(patterns) == {f"{store.COMMIT_MARKER_PREFIX}*"}


def test_empty_partitioned_table_preserves_schema(spark, out_dir):
    assert (
        Table(spark, out_dir, partition_by=["key"])
        .replace(make_key_value_df(spark))
        .dtypes
        == make_key_value_df(spark).dtypes
    )


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, out_dir).read()


def test_materialise_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_data_created_in_scope(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialise(outer_df),
            *run_concurrently(spark, lambda: materialise(outer_df)),
        ]
    assert not any(
        files.exists(spark, path) for df in scoped_dfs for path in df.inputFiles()
    )
    assert outer_df.count() == 3


def test_delete_scratch_folder_skips_folders_not_created_by_this_run(spark, tmp_path):
    files.delete_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_small_raises_over_limit_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 models"):
        collect_small(spark.range(3), "models", limit=2)
