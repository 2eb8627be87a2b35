"""Tests for joins that handle skewed keys."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, levenshtein, spark_partition_id

from counterfoil import settings
from counterfoil.functions.numbers import ALL_RULES
from counterfoil.operators import joins
from counterfoil.operators.frames import create_local_df
from counterfoil.operators.matching import build_number_join
from counterfoil.operators.number_index import edit_index, rule_index
from counterfoil.schemas import FEEDS
from counterfoil.session import configured
from tests.support import brute_force
from tests.support.spark import to_multiset, collect_tuples


def make_random_join_inputs(spark, alphabet, block_sizes):
    """Generate distinct (block, number) rows for each side of a join, as both lists and DataFrames."""
    rng = random.Random(11)

    def generate_rows():
        numbers = (
            (block, rng.choices(alphabet, k=rng.randrange(7)))
            for block, size in block_sizes
            for _ in range(size)
        )
        return sorted(
            {
                (block, "".join(number))
                for block, number in numbers
                if block < 2 or len(number) > 3
            }
        )

    ledger_rows = generate_rows()
    portal_rows = generate_rows()
    ledger_df = create_local_df(spark, ledger_rows, "block int, ledger_number string")
    portal_df = create_local_df(spark, portal_rows, "block int, portal_number string")
    return ledger_rows, portal_rows, (ledger_df, portal_df)


def test_lookup_join_allows_aqe_skew_optimization(spark, capsys):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(150_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    with configured(spark, skew_conf):
        totals_df = (
            joins.join_lookup(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        totals_df.collect()
        totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_join_is_null_safe(spark):
    df = create_local_df(spark, [(None,), ("a",), ("b",)], "key string")
    lookup_df = create_local_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert to_multiset(joins.join_lookup(df, lookup_df, ["key"])) == Counter(
        [(None, 1), ("a", 2), ("b", None)]
    )


def test_find_skewed_keys_returns_only_keys_above_threshold(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id % 4000) AS key")
    assert collect_tuples(
        joins.find_skewed_keys([df], ["key"], 2_000).select("key")
    ) == [(-1,)]
    assert joins.find_skewed_keys([df], ["key"], 100_000) is None


def test_many_skewed_keys_do_not_force_a_broadcast(spark, capsys):
    df = spark.range(24_000).selectExpr("id % 12000 AS key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        small_groups_df, large_groups_df = joins.split_by_group_size(df, ["key"], 1)
        large_groups_df.explain()
        assert (small_groups_df.count(), large_groups_df.count()) == (0, 24_000)
    assert "Broadcast" not in capsys.readouterr().out


def test_tiled_join_emits_each_pair_once_and_distributes_skewed_key(spark):
    left_df = spark.range(450).selectExpr("id AS a", "if(id < 400, 0, id) AS key")
    right_df = spark.range(100, 480).selectExpr("id AS b", "if(id < 400, 0, id) AS key")
    with configured(spark, {settings.TILE_ROWS.key: 40}):
        pairs_df = joins.tiled_join(left_df, right_df, ["key"])
        assert to_multiset(pairs_df.select("a", "b")) == to_multiset(
            left_df.join(right_df, "key").select("a", "b")
        )
        partition_sizes = to_multiset(pairs_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("rule", ALL_RULES)
def test_rule_index_candidates_include_all_matching_pairs(spark, rule):
    ledger_rows, portal_rows, dfs = make_random_join_inputs(
        spark, "0012/A%_\\", [(0, 150), (1, 40)]
    )
    ledger_keys_df, portal_keys_df = rule_index(*dfs, ["block"], [rule])
    candidates_df = ledger_keys_df.join(
        portal_keys_df, ["block", joins.SEARCH_KEY]
    ).drop(joins.SEARCH_KEY)
    pairs = {
        (a, t, g)
        for a, t in ledger_rows
        for b, g in portal_rows
        if a == b and rule in brute_force.get_matching_rules(t, g)
    }
    assert pairs and pairs <= set(collect_tuples(candidates_df))


def test_rule_index_candidate_count_is_linear_in_block_size(spark):
    size = 20_000
    ledger_df = spark.range(size).selectExpr(
        "0 AS block", "concat('LONGPREFIX-', 100000 + id) AS ledger_number"
    )
    portal_df = spark.range(size).selectExpr(
        "0 AS block", "concat('LONGPREFIX_', 100000 + id) AS portal_number"
    )
    ledger_keys_df, portal_keys_df = rule_index(ledger_df, portal_df, ["block"])
    assert (
        ledger_keys_df.join(portal_keys_df, ["block", joins.SEARCH_KEY]).count() == size
    )


@pytest.mark.parametrize("kind", ["inner", "full", "unpaired"])
def test_blocked_join_handles_small_and_skewed_blocks(spark, kind):
    ledger_rows, portal_rows, dfs = make_random_join_inputs(
        spark, "012345/ABCD_\\", [(1, 3), (2, 70), (3, 5), (4, 40)]
    )
    pairs = [
        (a, t, g)
        for a, t in ledger_rows
        for b, g in portal_rows
        if a == b and brute_force.get_matching_rules(t, g)
    ]
    unmatched = [
        (a, t, None) for a, t in set(ledger_rows) - {(a, t) for a, t, _ in pairs}
    ]
    unmatched += [
        (b, None, g) for b, g in set(portal_rows) - {(b, g) for b, _, g in pairs}
    ]
    with configured(spark, {settings.BLOCK_ROWS.key: 20, settings.TILE_ROWS.key: 5}):
        actual_df = getattr(build_number_join(["block"]), kind)(*dfs).select(
            "block", "ledger_number", "portal_number"
        )
    assert to_multiset(actual_df) == Counter(
        {"inner": pairs, "full": pairs + unmatched, "unpaired": unmatched}[kind]
    )


def test_first_partners_avoids_cross_product_when_all_rows_in_block_match(spark):
    size = 20_000
    ledger_df = spark.range(size).selectExpr(
        "0 AS block", "concat('A', id, '/FY') AS ledger_number", "id AS booked"
    )
    portal_df = spark.range(size).selectExpr(
        "0 AS block", "concat('B', id, '/FY') AS portal_number", "-id AS reported"
    )
    pairs_df = (
        build_number_join(["block"])
        .first_partners(ledger_df, portal_df, "booked", "reported")
        .select("booked", "reported")
    )
    assert set(collect_tuples(pairs_df)) == {(n, 1 - size) for n in range(size)} | {
        (0, -n) for n in range(size)
    }


def test_edit_index_join_finds_exactly_the_pairs_within_edit_distance(
    spark, tiny_limits
):
    ledger_rows, portal_rows, dfs = make_random_join_inputs(
        spark, "012A", [(0, 80), (1, 1)]
    )
    within_distance = levenshtein("ledger_number", "portal_number") <= 2
    pairs_df = joins.BlockedJoin(
        ["block"], within_distance, partial(edit_index, max_edits=2)
    ).inner(*dfs)
    expected = [
        (a, t, g)
        for a, t in ledger_rows
        for b, g in portal_rows
        if a == b and brute_force.edit_distance(t, g) <= 2
    ]
    assert to_multiset(
        pairs_df.select("block", "ledger_number", "portal_number")
    ) == Counter(expected)


@pytest.mark.parametrize("length", [19, 300])
def test_edit_index_matches_long_numbers_with_bounded_key_count(spark, length):
    rng = random.Random(length)
    originals = ["".join(rng.choices("012", k=length)) for _ in range(6)]

    def make_row_with_typos():
        number = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(number) + 1)
            number = (
                number[:pos]
                + rng.choice(["", "0", "A"])
                + number[pos + rng.randrange(2) :]
            )
        return 0, number

    dfs = [
        create_local_df(
            spark,
            {make_row_with_typos() for _ in range(200)},
            f"block int, {feed}_number string",
        )
        for feed in FEEDS
    ]
    within_distance = levenshtein("ledger_number", "portal_number", 2) >= 0
    ledger_keys_df, portal_keys_df = edit_index(*dfs, ["block"], max_edits=2)
    actual_df = (
        ledger_keys_df.join(portal_keys_df, ["block", joins.SEARCH_KEY])
        .filter(within_distance)
        .drop(joins.SEARCH_KEY)
    )
    assert set(collect_tuples(actual_df)) == set(
        collect_tuples(dfs[0].join(dfs[1], "block").filter(within_distance))
    )
    assert length < 300 or ledger_keys_df.count() == 19 * dfs[0].count()


@pytest.mark.parametrize("tolerance", [0, 1, 2.5, 7])
def test_values_within_tolerance_join_on_exactly_one_grid_cell(spark, tolerance):
    left_df = spark.range(-40, 40).select(
        col("id").alias("a"),
        joins.explode_nearby_cells(col("id"), tolerance).alias("cell"),
    )
    right_df = spark.range(-40, 40).select(
        col("id").alias("b"), joins.grid_cell(col("id"), tolerance).alias("cell")
    )
    pair_counts = to_multiset(left_df.join(right_df, "cell").select("a", "b"))
    assert all(
        pair_counts[a, b] == 1
        for a in range(-40, 40)
        for b in range(-40, 40)
        if abs(a - b) <= tolerance
    )
