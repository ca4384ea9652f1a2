"""Strict JSON parsing on top of ``from_json``, which is lenient by design."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    when,
    zip_with,
)

from tillbook.operators.rows import let

# Accept only standard JSON, at any nesting depth.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
}

STRING_TAG = "s"

_SENTINEL_CHAR = "\0"
# For each supported type, the prefix and suffix that wrap a string into a JSON value of that type.
_SENTINEL_WRAPPERS = {
    "string": ('"', '"'),
    "array<string>": ('["', '"]'),
    "map<string,string>": ('{"":"', '"}'),
}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. It is constant-folded and much cheaper to construct than with ``lit``."""
    return from_json(lit(json.dumps(value)), data_type)


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value of ``data_type``, returned as an array's first element; null if invalid.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of a pair whose second element is a sentinel holding the text's
    hash. No input can forge its own hash to close the array early.
    """

    def parse_with_sentinel(json_text: Column) -> Column:
        checksum, (prefix, suffix) = sha2(json_text, 256), _SENTINEL_WRAPPERS[data_type]
        pair = concat(
            lit("["), json_text, lit(f",{prefix}"), checksum, lit(f"{suffix}]")
        )
        return let(
            from_json(pair, f"array<{data_type}>", STRICT_JSON_OPTIONS),
            lambda parsed: when(
                (size(parsed) == 2) & get(parsed, 1).cast("string").contains(checksum),
                parsed,
            ),
        )

    return let(text, parse_with_sentinel)


def extract_raw_objects(text: Column, objects: Column) -> Column:
    """Return the raw text of each object in a JSON array, given the objects as normalized by ``from_json``.

    The raw and normalized text are both split after every closing brace, so their chunks align.
    """

    def split_after_braces(json_text: Column) -> Column:
        return regexp_extract_all(
            json_text, lit(rf'\G(?:"{_STRING_BODY}"|[^"}}]++)*+\}}'), 0
        )

    def mark_object_start(raw_chunk: Column, normalized_chunk: Column) -> Column:
        marked_chunk = concat(
            lit(_SENTINEL_CHAR), regexp_replace(raw_chunk, r"\A[^{]*+", "")
        )
        return when(
            normalized_chunk.startswith(_SENTINEL_CHAR), marked_chunk
        ).otherwise(raw_chunk)

    normalized = concat(lit(_SENTINEL_CHAR), array_join(objects, _SENTINEL_CHAR))
    delimited = array_join(
        zip_with(
            split_after_braces(text), split_after_braces(normalized), mark_object_start
        ),
        "",
    )
    return array_remove(split(delimited, _SENTINEL_CHAR), "")


def quote_numbers(text: Column) -> Column:
    """Rewrite JSON numbers as strings, so that ``1.50`` is not read back as ``1.5``."""
    next_number_pattern = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)({_NUMBER})(?!\s*:)'
    return regexp_replace(text, next_number_pattern, '$1"$2"')


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with ``STRING_TAG``.

    Once parsed as strings, ``"true"`` and ``true``, or ``"[]"`` and ``[]``, differ only by this tag.
    """
    return regexp_replace(text, f'"({_STRING_BODY}"?)', f'"{STRING_TAG}$1')
