"""Decode bytes to text and base64 to bytes, without failing the task on invalid input."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    decode,
    make_valid_utf8,
    split,
    unbase64,
    when,
)

# Listing every character lets the regex engine use a table lookup, which is twice as fast as ranges.
_BASE64_CHAR = f"[{string.ascii_letters}{string.digits}_-]"
_URLSAFE_BASE64_PATTERN = rf"\A(?:{_BASE64_CHAR}{{4}})*+(?:{_BASE64_CHAR}{{2}}(?:==)?|{_BASE64_CHAR}{{3}}=?)?\z"


def utf8_text(content: Column) -> Column:
    """Decode UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def decode_latin1(content: Column) -> Column:
    return decode(content, "ISO-8859-1")


def is_urlsafe_base64(data: Column) -> Column:
    return data.rlike(_URLSAFE_BASE64_PATTERN)


def urlsafe_base64_bytes(data: Column) -> Column:
    """Decode URL-safe base64, padded or not. Invalid input returns null rather than corrupt bytes."""
    # On long strings, splitting and joining is much faster than ``translate`` or ``replace``.
    standard_base64 = array_join(split(array_join(split(data, "-"), "+"), "_"), "/")
    return when(is_urlsafe_base64(data), unbase64(standard_base64))
