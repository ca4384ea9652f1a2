"""Reading dates and times from text. Impossible or misshapen values give null."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    minute,
    regexp_replace,
    second,
    trunc,
    try_to_date,
    unix_date,
)

from tillbook.functions.text import full_match_or_null

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = rf"{_MINUTE}:[0-5]\d"


class DateFormat(NamedTuple):
    """A datetime pattern, with the exact shape that text must have to be read by it."""

    pattern: str
    shape: str


ISO_DATE = DateFormat("yyyy-MM-dd", _ISO_DAY)
FOLDER_DATE_FORMAT = DateFormat("yyyy/MM/dd", rf"{_YEAR}/\d\d/\d\d")
DAY_FIRST_HYPHENS = DateFormat("d-M-yyyy", rf"\d\d?-\d\d?-{_YEAR}")
DAY_FIRST_SLASHES = DateFormat("d/M/yyyy", rf"\d\d?/\d\d?/{_YEAR}")
DAY_FIRST_ENGLISH = DateFormat("d MMM yyyy", rf"\d\d? [A-Za-z]{{3}} {_YEAR}")
MONTH_FIRST_SLASHES = DateFormat("M/d/yyyy", rf"\d\d?/\d\d?/{_YEAR}")
MONTH_FIRST_ENGLISH = DateFormat("MMM d, yyyy", rf"[A-Za-z]{{3}} \d\d?, {_YEAR}")


def parse_date(text: Column | str, style: DateFormat) -> Column:
    return try_to_date(full_match_or_null(text, style.shape), style.pattern)


def parse_instant(text: Column | str) -> Column:
    """An ISO 8601 date and time with an offset."""
    shape = rf"{_ISO_DAY}T{_SECOND}(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)"
    return full_match_or_null(text, shape).try_cast("timestamp")


def parse_local_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm``, seconds optional, as a wall-clock time without a zone."""
    return full_match_or_null(text, rf"{_ISO_DAY} (?:{_SECOND}|{_MINUTE})").try_cast(
        "timestamp_ntz"
    )


def parse_gateway_time(text: Column | str) -> Column:
    """The card gateway's ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm:ss`` wall-clock time."""
    iso = regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")
    return full_match_or_null(iso, f"{_ISO_DAY} {_SECOND}").try_cast("timestamp_ntz")


def wall_clock_seconds(time: Column) -> Column:
    """Seconds since 1970 on a clock without zones, so daylight saving cannot skew a difference."""
    days = unix_date(time.cast("date")).cast("bigint")
    return ((days * 24 + hour(time)) * 60 + minute(time)) * 60 + second(time)


def truncate_to_month(day: Column | str) -> Column:
    return trunc(day, "month")
