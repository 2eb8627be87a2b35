"""Invoice matching between the ledger and portal feeds.

Two invoices match if they have the same tax id, date and rounded total, and a number rule accepts them.
Matching is many-to-many: ledger invoices ``7/A`` and ``7/B`` both match portal invoice ``7``.
An unmatched invoice is called *open*.

Every function takes the union of both feeds in one DataFrame, as returned by ``dedup_invoices``.
"""

from collections.abc import Iterable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, unix_date

from counterfoil.functions.numbers import ALL_RULES, validate_rules, numbers_match
from counterfoil.operators.frames import union_all
from counterfoil.operators.joins import (
    BlockedJoin,
    grid_cell,
    explode_nearby_cells,
    tiled_join,
)
from counterfoil.operators.number_index import KEYED_RULES, rule_index
from counterfoil.operators.staging import ROW_IDS
from counterfoil.schemas import LEDGER, BLOCKING_KEYS, PORTAL
from counterfoil.storage.scratch import materialize


def select_side(
    invoices: DataFrame, feed: str, shared: Sequence[str] = BLOCKING_KEYS
) -> DataFrame:
    """Select one feed's invoices and prepare them for a join with the other feed on the ``shared`` columns.

    ``row_id`` is renamed to ``entry_id`` or ``line_id``, and the other non-key columns are prefixed with the feed.
    """
    value_cols = [
        name for name in invoices.columns if name not in ("feed", "row_id", *shared)
    ]
    renames = {
        "row_id": ROW_IDS[feed],
        **{name: f"{feed}_{name}" for name in value_cols},
    }
    return invoices.filter(col("feed") == feed).drop("feed").withColumnsRenamed(renames)


def split_sides(
    invoices: DataFrame, shared: Sequence[str] = BLOCKING_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split invoices into the ledger and portal sides of a join."""
    return select_side(invoices, LEDGER, shared), select_side(invoices, PORTAL, shared)


@cache
def _sides_match(rules: tuple[str, ...]) -> Column:
    return numbers_match("ledger_number", "portal_number", rules)


def build_number_join(
    block: Sequence[str] = BLOCKING_KEYS, rules: Iterable[str] = ALL_RULES
) -> BlockedJoin:
    """Build the join between the ledger and portal sides on ``block`` and the number rules."""
    rules = validate_rules(rules)
    return BlockedJoin(block, _sides_match(rules), partial(rule_index, rules=rules))


def has_ledger_side() -> Column:
    """Return whether a row of ``match_invoices`` contains a ledger invoice."""
    return col("ledger_number").isNotNull()


def has_portal_side() -> Column:
    """Return whether a row of ``match_invoices`` contains a portal invoice."""
    return col("portal_number").isNotNull()


def matched_pairs(invoices: DataFrame, rules: Iterable[str] = ALL_RULES) -> DataFrame:
    """Return one row per matching pair, with the columns of both sides."""
    return build_number_join(rules=rules).inner(*split_sides(invoices))


def find_earliest_pairs(
    invoices: DataFrame, rules: Iterable[str] = ALL_RULES
) -> DataFrame:
    """Return pairs that include each invoice's earliest-received match. May contain extra pairs and duplicates."""
    return build_number_join(rules=rules).first_partners(
        *split_sides(invoices), "ledger_received_at", "portal_received_at"
    )


def find_connecting_pairs(invoices: DataFrame) -> DataFrame:
    """Return pairs that preserve the connected components, with few pairs per skewed block. May contain duplicates."""
    unskewed, skewed = build_number_join().split(*split_sides(invoices))
    parts = [build_number_join().direct(*unskewed, "inner")]
    if skewed:
        parts.append(build_number_join(rules=["contains"]).searched(*skewed))
        parts.append(
            build_number_join(rules=KEYED_RULES).first_partners(
                *skewed, "entry_id", "line_id"
            )
        )
    return union_all(parts)


def match_invoices(invoices: DataFrame, rules: Iterable[str] = ALL_RULES) -> DataFrame:
    """Full outer join the feeds: one row per pair, plus one per unmatched invoice with the other side null."""
    return build_number_join(rules=rules).full(*split_sides(invoices))


def find_unmatched_sides(
    invoices: DataFrame, rules: Iterable[str] = ALL_RULES
) -> DataFrame:
    """Return the ledger-only and portal-only rows of ``match_invoices``."""
    return build_number_join(rules=rules).unpaired(*split_sides(invoices))


def members(joined: DataFrame) -> DataFrame:
    """Explode each joined row into one row per invoice, adding that invoice's columns under their original names."""
    value_cols = [
        name.removeprefix(f"{LEDGER}_")
        for name in joined.columns
        if name.startswith(f"{LEDGER}_")
    ]

    def invoice_struct(feed: str) -> Column:
        columns = (col(f"{feed}_{name}").alias(name) for name in value_cols)
        return struct(
            lit(feed).alias("feed"), col(ROW_IDS[feed]).alias("row_id"), *columns
        )

    return joined.select(
        "*", inline(array(invoice_struct(LEDGER), invoice_struct(PORTAL)))
    ).filter(col("number").isNotNull())


def open_invoices(invoices: DataFrame, rules: Iterable[str] = ALL_RULES) -> DataFrame:
    """Return the unmatched invoices, with the same columns as the input."""
    return members(find_unmatched_sides(invoices, rules)).select(invoices.columns)


def with_matched_flag(
    invoices: DataFrame, rules: Iterable[str] = ALL_RULES
) -> DataFrame:
    """Return each invoice once, with a boolean ``matched`` column."""
    unmatched = open_invoices(invoices, rules).select(
        "feed", "row_id", lit(False).alias("matched")
    )
    return invoices.join(unmatched, ["feed", "row_id"], "left").fillna(
        True, ["matched"]
    )


def union_all_and_open(
    invoices: DataFrame, rules: Iterable[str] = ALL_RULES
) -> DataFrame:
    """Union all invoices with a second copy of the unmatched ones, flagged by ``is_open``.

    Sums over matched invoices are the difference between the two sets, which avoids joining the flag back on.
    """
    unmatched = open_invoices(invoices, rules).withColumn("is_open", lit(True))
    return invoices.withColumn("is_open", lit(False)).unionByName(unmatched)


def find_near_candidates(
    invoices: DataFrame, max_days: int, max_amount: float
) -> tuple[DataFrame, Sequence[DataFrame]]:
    """Find same-supplier invoices within the date and amount tolerances, as matched pairs and skewed join sides.

    Dates and totals are bucketed into grid cells, so an invoice is only compared with its neighbours rather than all
    of its supplier's invoices. Unskewed cells yield the pairs that a number rule accepts. Skewed cells yield the two
    unjoined sides, with each ledger invoice replicated to every portal block within tolerance, so that they can be
    matched on equal blocking keys. ``day_gap`` and ``amount_gap`` are ledger minus portal.
    """
    projected = invoices.select("feed", "row_id", "number", *BLOCKING_KEYS)
    cell_keys = ["gstin", "day_cell", "amount_cell"]
    ledger = select_side(projected, LEDGER, ["gstin"])
    portal = select_side(projected, PORTAL)
    ledger = ledger.withColumn(
        "day_cell", explode_nearby_cells(unix_date("ledger_invoice_date"), max_days)
    )
    ledger = ledger.withColumn(
        "amount_cell", explode_nearby_cells(col("ledger_total"), max_amount)
    )
    portal = portal.withColumn(
        "day_cell", grid_cell(unix_date("invoice_date"), max_days)
    )
    portal = portal.withColumn("amount_cell", grid_cell(col("total"), max_amount))

    def filter_by_tolerance(df: DataFrame) -> DataFrame:
        gaps = {
            "amount_gap": col("ledger_total") - col("total"),
            "day_gap": datediff("ledger_invoice_date", "invoice_date").cast("bigint"),
        }
        filtered = df.withColumns(gaps).filter(
            (F.abs("amount_gap") <= max_amount) & (F.abs("day_gap") <= max_days)
        )
        return filtered.drop(
            "day_cell", "amount_cell", "ledger_total", "ledger_invoice_date"
        )

    unskewed, skewed = build_number_join(cell_keys).split(ledger, portal)
    pairs = filter_by_tolerance(build_number_join(cell_keys).direct(*unskewed, "inner"))
    if not skewed:
        return pairs, ()
    portal_blocks = skewed[1].drop("line_id", "portal_number").distinct()
    return pairs, (
        materialize(
            filter_by_tolerance(tiled_join(skewed[0], portal_blocks, cell_keys))
        ),
        skewed[1].drop(*cell_keys[1:]),
    )
