"""Parse card statements exported as a JSON array of objects keyed "0" to "11"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    transform,
    when,
)

from tillbook.extract.rejects import file_reject, type_mismatch_reject
from tillbook.functions.amounts import comma_amount, whole_number
from tillbook.functions.dates import DAY_FIRST_SLASHES, parse_date
from tillbook.functions.encodings import utf8_text
from tillbook.functions.json_text import (
    STRICT_JSON_OPTIONS,
    extract_raw_objects,
    parse_json_strict,
    quote_numbers,
    tag_strings,
)
from tillbook.functions.text import empty_to_null, strip
from tillbook.operators.positional import PositionalSchema
from tillbook.operators.rows import compute_once, explode_with_position
from tillbook.schemas import CREDICARD_TRANSACTION, parse_column_types

_CONVERTERS = {
    "string": lambda text: text,
    "date": lambda text: parse_date(text, DAY_FIRST_SLASHES),
    "bigint": whole_number,
    "double": lambda text: comma_amount(strip(replace(text, lit(" Bs")))),
}
_LENIENT_DATE_COLUMNS = PositionalSchema(
    CREDICARD_TRANSACTION, _CONVERTERS, strict=["bigint"]
)
_STRICT_DATE_COLUMNS = PositionalSchema(
    CREDICARD_TRANSACTION, _CONVERTERS, strict=["bigint", "date"]
)
_ROW_SCHEMA = ", ".join(
    f"`{i}` string" for i in range(len(parse_column_types(CREDICARD_TRANSACTION)))
)


def _validate_json_file(tagged_text: Column, elements: Column) -> Column:
    """Return a file reject unless the text is a JSON array of objects.

    Truncated or malformed JSON is dropped without counting as an error. Valid JSON with a
    different structure is an error, because it means the export format has changed.
    """
    is_statement = forall(elements, lambda element: element.startswith("{"))
    return (
        when(is_statement, None)
        .when(
            isnotnull(parse_json_strict(tagged_text, "string")),
            file_reject("not an array of objects", True),
        )
        .otherwise(file_reject("invalid JSON", False))
    )


def parse_json_statements(files: DataFrame, reject_bad_dates: bool) -> DataFrame:
    """Parse statements into one row per transaction, numbered by ``row_no``, skipping total rows.

    An unparseable date rejects its row if ``reject_bad_dates`` is set and becomes null otherwise.
    Rejected rows keep their raw JSON text.
    """
    text = utf8_text(col("content"))
    tagged_text = quote_numbers(tag_strings(text))
    parsed = compute_once(
        files, parsed=get(parse_json_strict(tagged_text, "array<string>"), 0)
    )
    validated = compute_once(
        parsed, fault=_validate_json_file(tagged_text, col("parsed"))
    )
    raw_objects = when(isnull("fault"), extract_raw_objects(text, col("parsed")))
    rows = explode_with_position(
        validated, raw_objects, "row_no", "written", outer=True
    )
    rows = compute_once(
        rows,
        element=from_json(
            quote_numbers(col("written")), _ROW_SCHEMA, STRICT_JSON_OPTIONS
        ),
    )

    values = transform(array("element.*"), lambda value: strip(empty_to_null(value)))
    schema = _STRICT_DATE_COLUMNS if reject_bad_dates else _LENIENT_DATE_COLUMNS
    typed_rows = schema.add_to(rows.drop("content", "parsed"), values)
    is_transaction = isnotnull("afiliado") & ~col("tarjeta").eqNullSafe("Total")
    records = typed_rows.filter(is_transaction | isnotnull("fault"))
    reject = coalesce("fault", type_mismatch_reject("written"))
    return records.withColumn("reject", reject).drop(
        "fault", "element", "written", "misfits"
    )
