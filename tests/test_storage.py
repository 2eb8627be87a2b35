"""Tests for atomic table commits and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from counterfoil.operators.frames import create_local_df
from counterfoil.storage import scratch
from counterfoil.storage.catalog import register
from counterfoil.storage.files import get_uri_path
from counterfoil.storage.keyed import KeyedTable
from counterfoil.storage.tables import MAX_SMALL_PARTS
from tests.support.spark import (
    Stopped,
    to_multiset,
    stopping_before_commit,
    collect_tuples,
)


def ids(df):
    return sorted(row[0] for row in collect_tuples(df))


def test_interrupted_write_preserves_previous_table_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with stopping_before_commit(warehouse, "numbers"), pytest.raises(Stopped):
        table.replace(spark.range(5))
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(table.read().selectExpr("id + 1 AS id"))) == [1, 2]
    assert [
        spark.read.parquet(folder).count() for folder in table.unused_folders()
    ] == [5]


def test_replace_deletes_only_folders_created_by_current_process(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("numbers")
    table.replace(spark.range(7))
    monkeypatch.setattr("counterfoil.storage.tables._own_folders", set())
    for size in range(3):
        table.replace(spark.range(size))
    assert [
        spark.read.parquet(folder).count() for folder in table.unused_folders()
    ] == [7]
    assert len(list(Path(get_uri_path(table.location)).iterdir())) == 3


def test_table_retains_at_most_max_labels(spark, warehouse, monkeypatch):
    monkeypatch.setattr("counterfoil.storage.tables.MAX_LABELS", 2)
    for label in "abcc":
        warehouse.table("numbers").append(spark.range(1), label)
    assert (
        warehouse.table("numbers").labels() == ["b", "c"]
        and warehouse.table("numbers").read().count() == 3
    )


def test_register_updates_catalog_and_refuses_to_overwrite_unrelated_table(
    spark, warehouse
):
    table = warehouse.table("numbers")
    for size in 3, 0, 2:
        table.replace(spark.range(size))
        register(table, "numbers")
        assert ids(spark.newSession().table("numbers")) == list(range(size))
    spark.range(1).write.saveAsTable("strangers")
    with pytest.raises(ValueError, match="another table"):
        register(table, "strangers")
    assert ids(spark.table("strangers")) == [0]


def test_small_appends_are_compacted_and_remain_idempotent_per_label(spark, warehouse):
    table = warehouse.table("numbers")
    batch_ids = range(MAX_SMALL_PARTS + 2)
    for batch_id in [*batch_ids, 0, 5]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
    assert ids(table.read()) == list(batch_ids) and len(table.parts()) == 3


def test_read_prunes_unselected_partitions(spark, warehouse):
    table = warehouse.table("numbers", col("id") % 3)
    table.append(spark.range(6))
    table.append(spark.range(10, 11))
    assert ids(table.read({1})) == [1, 4, 10] and ids(table.read({7})) == []
    assert len(table.read({1}).inputFiles()) == 2


def test_reading_missing_table_raises_unless_fallback_schema_is_given(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()
    assert warehouse.table("nothing").read(if_unwritten="id bigint").isEmpty()


def test_small_merges_append_and_large_merges_compact(spark, warehouse):
    totals = KeyedTable(
        warehouse.table("totals"),
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    all_keys_df = spark.range(5_000).withColumn("n", lit(1))
    totals.merge(all_keys_df)
    base_parts = totals.table.parts()
    totals.merge(
        create_local_df(spark, [(7, 2), (7, 3), (-1, 9)], "id bigint, n bigint")
    )
    assert totals.table.parts()[:-1] == base_parts
    assert to_multiset(totals.read().select("n")) == Counter(
        {(1,): 4_999, (6,): 1, (9,): 1}
    )
    totals.merge(all_keys_df)
    assert len(totals.table.parts()) == 1
    assert sorted(collect_tuples(totals.rows_for(spark.range(6, 8)))) == [
        (6, 2),
        (7, 7),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark, warehouse):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope():
        inner_df = scratch.materialize(outer_df)
        stored_df = warehouse.store("numbers", inner_df)
    assert not any(Path(get_uri_path(file)).exists() for file in inner_df.inputFiles())
    assert ids(outer_df) == ids(stored_df) == [0, 1]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)


def test_cleanup_deletes_intermediates_and_keeps_result_until_scope_exit(
    spark, tmp_path, monkeypatch
):
    def count_scratch_folders():
        return len(list(tmp_path.glob("*/*/scratch-*")))

    monkeypatch.setattr(
        scratch, "shared_folder", lambda _: str(tmp_path / "shared folder")
    )
    with scratch.scratch_scope():
        input_df = scratch.materialize(spark.range(5))
        result_df = scratch.materialize_and_clean_up(
            lambda: scratch.materialize(input_df.filter("id > 0")).filter("id < 4")
        )
        assert (count_scratch_folders(), input_df.count(), result_df.count()) == (
            2,
            5,
            3,
        )
    assert count_scratch_folders() == 0
