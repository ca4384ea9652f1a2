"""Parse Latin-1 CSV files stored in a binary column into records with any number of fields.

``from_csv`` needs a fixed schema and cannot distinguish an empty field from a missing one, so records
and fields are split with regular expressions. The patterns never backtrack, regardless of field size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    regexp_extract_all,
    replace,
    when,
    zip_with,
)

from tillbook.functions.encodings import decode_latin1
from tillbook.operators.rows import explode_with_position

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_FIELD_PARTS = rf'(?:"({_QUOTED_TEXT})"?)?+([^,]*+)'


def split_csv_records(content: Column) -> Column:
    """Split CSV content into raw record strings, including blank lines."""
    return regexp_extract_all(decode_latin1(content), lit(_RECORD), 1)


def split_csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields. A blank line returns an empty array."""
    prefixed_record = concat(lit(","), record)
    pattern = lit("," + _FIELD_PARTS)
    fields = zip_with(
        regexp_extract_all(prefixed_record, pattern, 1),
        regexp_extract_all(prefixed_record, pattern, 2),
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )
    return when(record == "", array()).otherwise(fields)


def explode_csv(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per field: ``record_no, field_no, value``."""
    records = explode_with_position(
        files, split_csv_records(col("content")), "record_no", "record"
    )
    fields = explode_with_position(
        records, split_csv_fields(col("record")), "field_no", "value"
    )
    return fields.drop("content", "record")
