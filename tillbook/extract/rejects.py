"""Helpers for the ``reject`` column, which records what an extractor dropped and why."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, array_size, concat, lit, struct, when

_REJECT_SCHEMA = "struct<level: string, reason: string, raw: string, is_error: boolean>"


def _build_reject(
    level: str, reason: Column | str, raw: Column | str, is_error: bool
) -> Column:
    return struct(lit(level), lit(reason), raw, lit(is_error)).cast(_REJECT_SCHEMA)


def file_reject(reason: Column | str, is_error: bool) -> Column:
    """Build a reject for an entire file. With ``is_error``, it also counts as an error for the run."""
    return _build_reject("file", reason, lit(None), is_error)


def document_reject(reason: Column | str, raw: Column | str) -> Column:
    return _build_reject("document", reason, raw, False)


def row_reject(reason: Column | str, raw: Column | str) -> Column:
    return _build_reject("row", reason, raw, False)


def type_mismatch_reject(raw: Column | str) -> Column:
    """Return a row reject if ``PositionalSchema`` found type mismatches, otherwise null."""
    reason = concat(lit("unreadable value in "), array_join("misfits", ", "))
    return when(array_size("misfits") > 0, row_reject(reason, raw))


def filter_accepted(records: DataFrame) -> DataFrame:
    return records.filter("reject IS NULL").drop("reject")


def rejected(records: DataFrame, position_col: str | None) -> DataFrame:
    """Return the rejected records with ``level, reason, raw`` and ``item_no`` (0 for a file)."""
    item_no = f"coalesce({position_col}, 0)" if position_col else "0"
    return records.filter("reject IS NOT NULL").selectExpr(
        "*", "reject.*", f"{item_no} AS item_no"
    )
