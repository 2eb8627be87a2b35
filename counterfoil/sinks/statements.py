"""Per-supplier statements listing the invoices that don't reconcile between the supplier's and the buyer's records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    lit,
    size,
    sort_array,
    struct,
)

from counterfoil.functions.text import is_missing
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.sequences import with_page_number
from counterfoil.plans.feeds import load_open_invoices
from counterfoil.schemas import LEDGER, PORTAL
from counterfoil.storage.scratch import scratch_scope
from counterfoil.storage.tables import Warehouse

ITEMS_PER_PAGE = 100
STATEMENT_SCHEMA = (
    "gstin string, page_no bigint, page_count bigint, "
    "items array<struct<feed: string, number: string, date: date, total: double>>"
)


def build_statement_pages(
    open_invoices: DataFrame, page_size: int = ITEMS_PER_PAGE
) -> DataFrame:
    """Build one document per page of each supplier's open invoices, sorted by date, then ledger before portal.

    Pagination bounds the document size regardless of how many invoices a supplier has. Invoices without
    a tax id are excluded because they have no recipient.
    """
    supplier_invoices = open_invoices.filter(~is_missing("gstin"))
    paginated = with_page_number(
        supplier_invoices, ["gstin"], ["invoice_date", "feed", "row_id"], page_size
    )
    item = struct("feed", "number", col("invoice_date").alias("date"), "total").alias(
        "item"
    )
    items = sort_array(collect_list(struct("row_no", item)))["item"]
    pages = paginated.groupBy("gstin", "page_no").agg(items.alias("items"))
    page_counts = supplier_invoices.groupBy("gstin").agg(
        ceil(count("*") / page_size).alias("page_count")
    )
    return join_lookup(pages, page_counts, ["gstin"]).select(
        "gstin", "page_no", "page_count", "items"
    )


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read statement documents from a folder of JSON Lines files."""
    return spark.read.schema(STATEMENT_SCHEMA).option("mode", "FAILFAST").json(folder)


def summarise_statements(pages: DataFrame) -> DataFrame:
    """Return one row per document with its item count, first and last invoice number, and total per feed."""

    def sum_feed_total(feed: str) -> Column:
        feed_items = F.filter("items", lambda item: item["feed"] == feed)
        return aggregate(
            feed_items, lit(0.0), lambda acc, item: acc + item["total"]
        ).alias(f"{feed}_total")

    return pages.select(
        "gstin",
        "page_no",
        "page_count",
        size("items").cast("bigint").alias("item_count"),
        element_at("items", 1)["number"].alias("first_number"),
        element_at("items", -1)["number"].alias("last_number"),
        sum_feed_total(LEDGER),
        sum_feed_total(PORTAL),
    )


def supplier_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each supplier's open invoices as paginated JSON documents and return a summary of each document."""
    folder = Warehouse(spark, out_dir).new_folder("supplier_statements")
    with scratch_scope():
        build_statement_pages(load_open_invoices(spark, data_dir)).write.json(folder)
    return summarise_statements(read_statements(spark, folder))
