"""Parse card statement and delivery export workbooks by cell position."""

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from tillbook import schemas
from tillbook.extract.rejects import file_reject, type_mismatch_reject, row_reject
from tillbook.functions.amounts import plain_number, whole_number
from tillbook.functions.dates import DAY_FIRST_HYPHENS, ISO_DATE, DateFormat, parse_date
from tillbook.functions.text import strip
from tillbook.operators.positional import PositionalSchema
from tillbook.operators.rows import compute_once
from tillbook.sources.workbooks import with_first_sheet


@dataclass(frozen=True)
class SheetLayout:
    """A sheet's schema, header position and cell parsing options.

    Data follows the first ``header_rows`` rows or, if ``header_text`` is given, the first row
    that starts with that text.
    """

    ddl: str
    header_rows: int = 1
    header_text: str | None = None
    date_style: DateFormat = ISO_DATE
    blank_numbers_allowed: bool = False
    skip_blank_first_cell: bool = False


SETTLEMENTS_LAYOUT = SheetLayout(schemas.UBII_SETTLEMENT)
BATCH_DETAILS_LAYOUT = SheetLayout(
    schemas.UBII_TRANSACTION, date_style=DAY_FIRST_HYPHENS
)
GATEWAY_LAYOUT = SheetLayout(
    schemas.GATEWAY_TRANSACTION, header_text="Fecha Transacción"
)
MAIL_ORDERS_LAYOUT = SheetLayout(
    schemas.DELIVERY_ORDER, header_rows=2, blank_numbers_allowed=True
)
LAKE_ORDERS_LAYOUT = replace(MAIL_ORDERS_LAYOUT, skip_blank_first_cell=True)


def _cell_text(cell: Column) -> Column:
    return strip(cell["text"])


def _is_non_empty(cell: Column) -> Column:
    return _cell_text(cell) != ""


def _parse_integer_cell(cell: Column) -> Column:
    """Parse an integer. Numeric cells are truncated toward zero; text must already be an integer."""
    truncated = substring_index(cell["text"], ".", 1)
    return whole_number(
        when(cell["kind"] == "number", truncated).otherwise(_cell_text(cell))
    )


def _parse_date_cell(cell: Column, date_format: DateFormat) -> Column:
    """Parse a date. A date cell that holds only a time returns null."""
    native_date = substring(cell["text"], 1, 10).try_cast("date")
    return when(cell["kind"] == "date", native_date).otherwise(
        parse_date(_cell_text(cell), date_format)
    )


def _parse_boolean_cell(cell: Column) -> Column:
    """Parse a boolean. Only false, 0 and empty text are false; even the text "No" is true."""
    kind = cell["kind"]
    falsy_text = (
        when(kind == "boolean", "False").when(kind == "number", "0").otherwise("")
    )
    return cell["text"] != falsy_text


@cache
def _build_typed_columns(layout: SheetLayout) -> PositionalSchema:
    converters = {
        "string": _cell_text,
        "double": lambda cell: plain_number(_cell_text(cell)),
        "bigint": _parse_integer_cell,
        "date": lambda cell: _parse_date_cell(cell, layout.date_style),
        "boolean": _parse_boolean_cell,
    }
    is_present = _is_non_empty if layout.blank_numbers_allowed else isnotnull
    return PositionalSchema(layout.ddl, converters, ("double", "bigint"), is_present)


@cache
def _sheet_metadata_columns(layout: SheetLayout) -> dict[str, Column]:
    """Compute the last ``header_row`` and the ``width`` of a sheet before it is exploded into rows."""
    header_row = lit(layout.header_rows)
    if layout.header_text:
        headers = F.filter(
            "sheet", lambda row: _cell_text(get(row["cells"], 0)) == layout.header_text
        )
        header_row = get(headers, 0)["row_no"]
    width = array_max(transform("sheet", lambda row: array_size(row["cells"])))
    return {"header_row": header_row, "width": width}


@cache
def _validate_row(layout: SheetLayout) -> Column:
    min_width = len(schemas.parse_column_types(layout.ddl))
    raw = to_json("cells.text")
    error_message = concat(lit("unreadable workbook: "), "sheet_error")
    return (
        when(isnotnull("sheet_error"), file_reject(error_message, is_error=True))
        .when(
            col("width") < min_width,
            row_reject(f"sheet has fewer than {min_width} columns", raw),
        )
        .otherwise(type_mismatch_reject(raw))
    )


def parse_sheets(files: DataFrame, layout: SheetLayout) -> DataFrame:
    """Parse each workbook's first sheet into one record per data row, numbered by ``row_no``."""
    sheets = compute_once(with_first_sheet(files), **_sheet_metadata_columns(layout))
    has_value = _is_non_empty if layout.skip_blank_first_cell else isnotnull
    is_data_row = expr("row_no > header_row") & has_value(get("cells", 0))
    rows = sheets.selectExpr("* EXCEPT (sheet)", "inline_outer(sheet)")
    typed_rows = _build_typed_columns(layout).add_to(
        rows.filter(is_data_row | isnotnull("sheet_error")), col("cells")
    )
    temp_columns = ("sheet_error", "header_row", "width", "cells", "misfits")
    return typed_rows.withColumn("reject", _validate_row(layout)).drop(*temp_columns)
