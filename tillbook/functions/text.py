"""Column functions for extracting and normalizing fields in free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    upper,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Java regex flags: only \n terminates a line, ^ and $ match per line, and \s matches Unicode whitespace.
LINE_FLAGS = "(?dmU)"

# Matches a single whitespace character other than a newline.
INLINE_WHITESPACE = r"[^\S\n]"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace, including the tabs and carriage returns that ``trim`` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def find(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or an empty string if there is no match."""
    return regexp_extract(text, LINE_FLAGS + pattern, group)


def find_all(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from every match, in order."""
    return regexp_extract_all(text, lit(LINE_FLAGS + pattern), group)


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null.

    Avoids ``regexp_substr``, which would evaluate it twice inside a lambda.
    """
    return get(regexp_extract_all(text, lit(rf"\A(?:{pattern})\z"), 0), 0)


def field(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract and trim a capture group from the first match, or null if it is missing or empty."""
    return empty_to_null(strip(find(text, pattern, group)))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return regexp_replace(strip(text), r"(?U)\s+", " ")


def normalize_tax_id(text: Column | str) -> Column:
    """Normalize a tax ID to uppercase letters and digits so that formatting variants compare equal."""
    return empty_to_null(regexp_replace(upper(text), "[^A-Z0-9]+", ""))
