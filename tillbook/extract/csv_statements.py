"""Parse card statements exported as Latin-1 CSV with a preamble and a totals footer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    lit,
    lower,
    ltrim,
    transform,
    when,
)

from tillbook.extract.rejects import row_reject
from tillbook.functions.amounts import parse_decimal_point_amount
from tillbook.functions.dates import DAY_FIRST_SLASHES, parse_date
from tillbook.functions.text import strip
from tillbook.operators.positional import PositionalSchema
from tillbook.operators.rows import compute_once, explode_with_position
from tillbook.schemas import PLATCO_TRANSACTION
from tillbook.sources.csv_files import split_csv_records, split_csv_fields

_PREAMBLE_RECORDS = 4
_REQUIRED_FIELDS = 4
_FOOTER = "totales"

_COLUMNS = PositionalSchema(
    PLATCO_TRANSACTION,
    {
        "string": strip,
        "date": lambda text: parse_date(strip(text), DAY_FIRST_SLASHES),
        "double": lambda text: parse_decimal_point_amount(strip(text)),
    },
)


def parse_csv_statements(files: DataFrame) -> DataFrame:
    """Return one row per transaction, numbered by ``record_no``. Trailing fields are optional."""
    last_nonempty_record_no = array_max(
        transform("records", lambda text, i: when(text != "", i + 1))
    )
    split_df = compute_once(files, records=split_csv_records(col("content")))
    records_df = explode_with_position(
        compute_once(split_df, last_record=last_nonempty_record_no),
        "records",
        "record_no",
        "record",
    )
    body_df = records_df.filter(col("record_no") > _PREAMBLE_RECORDS).drop(
        "content", "records"
    )
    fields_df = compute_once(body_df, fields=split_csv_fields(col("record")))
    typed_df = _COLUMNS.add_to(fields_df, col("fields"))

    is_last = col("record_no") == col("last_record")
    is_footer = is_last & lower("terminal").startswith(_FOOTER)
    missing_fields_reject = row_reject(
        f"fewer than {_REQUIRED_FIELDS} fields", "record"
    )
    derived_columns = {
        # Strip the leading apostrophe that spreadsheets add to keep digits as text.
        "tarjeta": ltrim("tarjeta", lit("'")),
        "reject": when(array_size("fields") < _REQUIRED_FIELDS, missing_fields_reject),
    }
    transactions_df = typed_df.filter((col("terminal") != "") & ~is_footer).withColumns(
        derived_columns
    )
    return transactions_df.drop("last_record", "record", "fields", "misfits")
