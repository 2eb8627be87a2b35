"""Tests comparing running totals, ranks and medians with Spark's built-in single-task windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, median, rank, row_number

from counterfoil.operators import sequences
from counterfoil.session import configured
from tests.support.spark import assert_same_rows, collect_tuples


@pytest.fixture
def rows(spark):
    """Yield skewed data with one hot key, a null key and many small groups.

    AQE coalescing is disabled so that range partitions are not merged into a single task.
    """
    group_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 <> 1 THEN string(id % 97) END AS grp"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(600).selectExpr(
            "id", group_expr, "double(pmod(hash(id), 23) - 8) AS amount"
        )


@pytest.mark.parametrize("group", [[], ["grp"]])
def test_running_totals(rows, any_limits, group):
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected = rows.withColumns(
        {"running": F.sum("amount").over(window), "place": row_number().over(window)}
    )
    actual = sequences.with_running_totals(
        rows, group, order_by, running=col("amount"), place=lit(1)
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("group", [[], ["grp"]])
def test_ties_share_a_rank(rows, group):
    expected = rows.withColumn(
        "rank", rank().over(Window.partitionBy(*group).orderBy(desc("amount")))
    )
    assert_same_rows(
        sequences.with_rank(rows, group, [-col("amount")], "rank"), expected
    )


def test_exact_median_handles_odd_and_even_row_counts(rows, any_limits):
    expected = rows.groupBy("grp").agg(
        median("amount").alias("middle"), count("*").alias("row_count")
    )
    assert_same_rows(
        sequences.exact_median(rows, ["grp"], "amount", "middle"), expected
    )


def test_page_numbers_follow_sort_order(spark):
    paginated_df = sequences.with_page_number(spark.range(5), [], [desc("id")], 2)
    assert sorted(collect_tuples(paginated_df)) == [
        (0, 5, 3),
        (1, 4, 2),
        (2, 3, 2),
        (3, 2, 1),
        (4, 1, 1),
    ]
