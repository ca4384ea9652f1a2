"""Shared patterns and helpers for parsing fiscal-printer text."""

from pyspark.sql import Column

from tillbook.functions.amounts import comma_amount
from tillbook.functions.dates import DAY_FIRST_HYPHENS, parse_date
from tillbook.functions.text import find

# Patterns for the amount following a label, the date, the time and the printer's serial number.
AMOUNT_PATTERN = r"\s+Bs\s*([-\d.,]+)"
DATE_PATTERN = r"FECHA:\s+(\d\d-\d\d-\d{4})"
TIME_PATTERN = r"HORA:\s+(\d\d:\d\d)"
SERIAL_PATTERN = r"^MH\s+(\S+)"


def extract_amount(text: Column | str, pattern: str, group: int = 1) -> Column:
    return comma_amount(find(text, pattern, group))


def extract_date(text: Column | str, pattern: str = DATE_PATTERN) -> Column:
    return parse_date(find(text, pattern), DAY_FIRST_HYPHENS)
