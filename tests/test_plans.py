"""Tests for the physical plan properties that the core transformations need in order to scale."""

import re
from datetime import date

import pytest

from counterfoil.operators.dedup import (
    dedup_ledger,
    dedup_portal,
    drop_tax_rate_columns,
)
from counterfoil.operators.matching import match_invoices, find_near_candidates
from counterfoil.operators.staging import clean_ledger
from counterfoil.plans.feeds import load_invoices
from counterfoil.sources.portal_csv import read_portal_csv
from counterfoil.sources.tables import read_entries, read_lines
from counterfoil.suppliers.gaps import get_top_gaps
from tests.support.exports import PORTAL_CSV_PREAMBLE, write_folder
from tests.support.spark import collect_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def invoices(spark, sample_dir):
    return load_invoices(spark, sample_dir)


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_cleaning_avoids_shuffle_and_parses_each_date_once(spark, sample_dir, plan_of):
    plan = plan_of(clean_ledger(read_entries(spark, sample_dir)))
    assert (
        count_operators("Exchange", plan) == 0
        and plan.count("regexp_extract(") == 1
        and "Python" not in plan
    )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(dedup_ledger(clean_ledger(read_entries(spark, sample_dir))))
    assert count_operators("Exchange", plan) == 1 and "partial_min" in plan


def test_large_single_file_table_is_read_into_multiple_partitions(spark, tmp_path):
    df = spark.range(150_000, numPartitions=1).selectExpr(
        "id AS line_id", "sha2(string(id), 256) AS number"
    )
    df.write.parquet(str(tmp_path / "portal_lines.parquet"))
    num_partitions = (
        read_lines(spark, tmp_path)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert num_partitions > 1 or spark.sparkContext.defaultParallelism <= 2


def test_typical_exports_are_read_without_python_udfs_or_shuffle(
    spark, tmp_path, plan_of
):
    df = read_portal_csv(
        spark,
        write_folder(
            tmp_path / "in", {"a b+c%20é.csv": PORTAL_CSV_PREAMBLE + 'G,"1\n2",R,d,v'}
        ),
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(df))
    assert collect_tuples(df) == [("a b+c%20é.csv", 4, "G", "1\n2", "d", "v")]


def test_matching_uses_single_equi_join(invoices, plan_of):
    plan = plan_of(match_invoices(invoices))
    assert (
        count_operators(r"\w+Join", plan) == count_operators("SortMergeJoin", plan) == 1
        and count_operators("Exchange", plan) == 2
    )


def test_tolerance_grid_cells_are_part_of_join_key(invoices, plan_of):
    assert re.search(
        r"Left keys \[3\]: \[gstin#\d+, day_cell#\w+, amount_cell#",
        plan_of(find_near_candidates(invoices, 7, 5)[0]),
    )


def test_top_gaps_applies_window_group_limit_before_shuffle(invoices, plan_of):
    assert "row_number(), 10, Partial" in plan_of(get_top_gaps(invoices, 10))
