"""Parse XLSX workbooks stored in a binary column into rows of cells."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer, isnotnull, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tillbook.operators.rows import explode_with_position
from tillbook.sources import ooxml

logger = logging.getLogger(__name__)

# Pickle the parser module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(ooxml)

_CELL_TYPE = StructType().add("kind", StringType()).add("text", StringType())
_SHEET_TYPE = ArrayType(
    StructType().add("row_no", IntegerType()).add("cells", ArrayType(_CELL_TYPE))
)
_CELLS_PER_BATCH = 200_000


def with_first_sheet(files: DataFrame, log_id_column: str | None = None) -> DataFrame:
    """Replace ``content`` with ``sheet``, an array of ``(row_no, cells)``, and ``sheet_error``, set on failure.

    Cells are indexed by column position and are null where the sheet has no value. Their
    ``kind`` is text, number, boolean or date. Callers that do not store rejects can set ``log_id_column``
    to log unreadable workbooks on the executors, identified by that column's value.
    """
    passthrough_schema = StructType(
        [field for field in files.schema if field.name != "content"]
    )
    sheet_type = to_arrow_type(_SHEET_TYPE)
    parse_first_sheet = ooxml.first_sheet

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheets, errors, n_cells = [], [], 0
            for end, content in enumerate(batch["content"], start=1):
                try:
                    sheet, error = parse_first_sheet(content.as_py()), None
                except MemoryError:
                    raise
                except Exception as exc:
                    # A corrupt file raises different exception types in the zip, deflate and XML layers.
                    sheet, error = None, f"{type(exc).__name__}: {exc}"
                    if log_id_column:
                        logger.warning(
                            "Unreadable workbook %s: %s",
                            batch[log_id_column][end - 1],
                            error,
                        )
                sheets.append(sheet)
                errors.append(error)
                n_cells += sum(len(row) for _, row in sheet or ())
                if n_cells >= _CELLS_PER_BATCH or end == len(batch):
                    output_batch = batch.drop_columns("content")[
                        end - len(sheets) : end
                    ]
                    output_batch = output_batch.append_column(
                        "sheet", pa.array(sheets, sheet_type)
                    )
                    yield output_batch.append_column(
                        "sheet_error", pa.array(errors, pa.string())
                    )
                    sheets, errors, n_cells = [], [], 0

    return files.mapInArrow(
        parse_partition,
        passthrough_schema.add("sheet", _SHEET_TYPE).add("sheet_error", StringType()),
    )


def explode_sheet_cells(workbooks: DataFrame) -> DataFrame:
    """Explode the output of ``with_first_sheet`` into one row per cell: ``row_no, col_no, kind, text, number``."""
    passthrough_columns = workbooks.drop("sheet", "sheet_error").columns
    rows = workbooks.select(*passthrough_columns, inline_outer("sheet"))
    cells = explode_with_position(rows, "cells", "col_no", "cell").where(
        isnotnull("cell")
    )
    number = when(col("cell.kind") == "number", col("cell.text").cast("double"))
    return cells.select(
        *passthrough_columns, "row_no", "col_no", "cell.*", number.alias("number")
    )
