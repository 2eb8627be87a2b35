"""Reader for the ledger's XLSX exports, which contain a header, one row per entry, and a footer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from counterfoil.operators.staging import stage_ledger
from counterfoil.schemas import LEDGER_FIELDS
from counterfoil.sources.exports import LEDGER_EXTENSION, list_exports
from counterfoil.sources.xlsx import read_sheet_rows

# Export file layout. The first seven columns are the staging fields.
FIRST_DATA_ROW = 8
FOOTER_ROWS = 1


def read_workbooks(listing: DataFrame) -> DataFrame:
    """Read every sheet row of the listed workbooks, including header and footer rows, as staged ledger fields."""
    fields = {
        name: get("cells", position) for position, name in enumerate(LEDGER_FIELDS)
    }
    sheet_rows = read_sheet_rows(listing, len(LEDGER_FIELDS)).withColumns(fields)
    return stage_ledger(sheet_rows).drop("cells", "red_columns")


def extract_staging_rows(
    sheet_rows: DataFrame,
    first_row: int = FIRST_DATA_ROW,
    footer_rows: int = FOOTER_ROWS,
) -> DataFrame:
    """Return the rows between header and footer. The last ``footer_rows`` rows are dropped regardless of content."""
    is_data_row = col("row_no").between(first_row, col("last_row") - footer_rows)
    return sheet_rows.filter(is_data_row).select("file_path", "row_no", *LEDGER_FIELDS)


def get_rejected_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return the files that could not be read as workbooks, each with its ``error``."""
    return sheet_rows.filter(col("error").isNotNull()).select("file_path", "error")


def read_ledger_xlsx(
    spark: SparkSession,
    folder: str,
    first_row: int = FIRST_DATA_ROW,
    footer_rows: int = FOOTER_ROWS,
) -> DataFrame:
    """Read all ledger exports in a folder as staging rows, each with its source file and row number."""
    return extract_staging_rows(
        read_workbooks(list_exports(spark, folder, LEDGER_EXTENSION)),
        first_row,
        footer_rows,
    )
