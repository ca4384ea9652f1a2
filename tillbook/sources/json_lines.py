"""JSON Lines support: table exports, mailbox exports and schema validation."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_position,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    reverse,
    substr,
    transform,
    when,
)

from tillbook.functions.amounts import plain_number
from tillbook.functions.dates import ISO_DATE, parse_date, parse_instant
from tillbook.functions.json_text import (
    STRING_TAG,
    nested_literal,
    parse_json_strict,
    quote_numbers,
    tag_strings,
)
from tillbook.functions.text import strip
from tillbook.operators.positional import PositionalSchema
from tillbook.operators.rows import compute_once, let
from tillbook.schemas import parse_column_types
from tillbook.sources.inputs import MESSAGES_SCHEMA

_JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines to a new directory, preserving nulls, accents and microseconds."""
    df.write.options(ignoreNullFields=False, **_JSON_OPTIONS).json(path)


def read_mail_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a mailbox export with one message per line. Malformed lines fail the read instead of being dropped."""
    return spark.read.json(path, MESSAGES_SCHEMA, mode="FAILFAST")


def inspect_json_lines(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Return each exported line with the ``ddl`` columns parsed from it and its key and null counts."""
    lines = spark.read.text(path, lineSep="\n").toDF("line")
    parsed = lines.withColumn("entries", from_json("line", "map<string,string>"))
    return parsed.selectExpr(
        *(
            f"CAST(entries['{name}'] AS {data_type}) AS {name}"
            for name, data_type in parse_column_types(ddl).items()
        ),
        "size(entries) AS n_keys",
        "size(filter(map_values(entries), value -> value IS NULL)) AS n_nulls",
        "line",
    )


def _strip_string_tag(text: Column) -> Column:
    return substr(text, lit(len(STRING_TAG) + 1))


def _json_string(value: Column) -> Column:
    return when(value.startswith(STRING_TAG), _strip_string_tag(value))


def _as_text(value: Column) -> Column:
    return coalesce(_json_string(value), when(value.rlike(r"^[^\[{]"), value))


def _as_number(value: Column) -> Column:
    is_number = value.rlike(r"^[-\d]")
    number = when(is_number, value.cast("double")).otherwise(
        plain_number(_json_string(value))
    )
    return let(number, lambda x: when(F.abs(x) < math.inf, x))


_CONVERTERS = {
    "string": _as_text,
    "double": _as_number,
    "date": lambda value: parse_date(_json_string(value), ISO_DATE),
    "timestamp": lambda value: parse_instant(_json_string(value)),
}


def validate_json_lines(lines: DataFrame, ddl: str) -> DataFrame:
    """Parse each non-blank ``line`` into the ``ddl`` columns and add validation error columns.

    ``malformed`` is true unless the line is a single JSON object. ``unknown_key`` is the smallest key
    not in the schema, and ``bad_value`` is the smallest key whose value fails type conversion. Missing
    columns are null. For duplicate keys, the last value is used.
    """
    tagged_names = nested_literal(
        [STRING_TAG + name for name in parse_column_types(ddl)], "array<string>"
    )
    parsed = compute_once(
        lines.filter(strip("line") != ""),
        parsed=parse_json_strict(
            quote_numbers(tag_strings(col("line"))), "map<string,string>"
        ),
    )
    entries = get("parsed", 0)
    with_reversed_entries = parsed.withColumns(
        {"keys": reverse(map_keys(entries)), "texts": reverse(map_values(entries))}
    )
    values = transform(
        tagged_names, lambda name: get("texts", array_position("keys", name) - 1)
    )
    typed = PositionalSchema(ddl, _CONVERTERS, strict=_CONVERTERS).add_to(
        with_reversed_entries, values
    )
    error_columns = {
        "malformed": isnull("keys"),
        "unknown_key": _strip_string_tag(array_min(array_except("keys", tagged_names))),
        "bad_value": array_min("misfits"),
    }
    return typed.withColumns(error_columns).drop("parsed", "keys", "texts", "misfits")
