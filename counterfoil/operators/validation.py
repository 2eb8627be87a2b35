"""Identify the rows that cleaning rejects and report their validation errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from counterfoil.functions.text import stage
from counterfoil.operators.frames import filter_without_pushdown
from counterfoil.operators.staging import TYPED_FIELDS


class UnreadableRowsError(ValueError):
    """Raised in strict mode when a date or amount cannot be parsed."""


def _field_error(field: str) -> Column:
    reason = when(stage(field, "") == "", "missing").otherwise("malformed")
    raw_text = col(field).cast("string")
    return struct(
        lit(field).alias("field_name"),
        raw_text.alias("raw_text"),
        reason.alias("reason"),
    )


def unreadable_rows(rows: DataFrame, feed: str) -> DataFrame:
    """Return a feed's invalid rows with their original columns, plus ``feed`` and a ``problems`` array of errors."""
    error_flags = {
        f"_bad_{field}": parser(stage(field, "")).isNull()
        for field, (_, parser) in TYPED_FIELDS[feed].items()
    }
    rejected_df = filter_without_pushdown(
        rows.withColumns(error_flags), greatest(*error_flags)
    )
    errors = array(
        *(
            when(col(f"_bad_{field}"), _field_error(field))
            for field in TYPED_FIELDS[feed]
        )
    )
    return rejected_df.select(
        lit(feed).alias("feed"), *rows.columns, array_compact(errors).alias("problems")
    )


def raise_if_unreadable(rejected_df: DataFrame) -> None:
    """Raise ``UnreadableRowsError`` with a sample error if any rows were rejected."""
    if sample := rejected_df.select("feed", inline("problems")).first():
        raise UnreadableRowsError(
            f"{sample.feed} field {sample.field_name} is {sample.reason}: {sample.raw_text!r}"
        )
