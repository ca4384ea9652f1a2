"""Helpers for parsing scalar values and for grouping, sorting and aggregating in-memory rows."""

import hashlib
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

STUB_LABEL = "CONTINGENCIA_FINAL_LOCAL"


def capture(text, pattern, group=1):
    matches = re.finditer(pattern, text, re.MULTILINE)
    return next((match[group].strip() or None for match in matches), None)


def number(text):
    return (
        float(text)
        if text and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
        else None
    )


def parse_integer(text):
    is_valid_bigint = (
        text and re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**63
    )
    return int(text) if is_valid_bigint else None


def parse_bolivars(text):
    return number(text and text.translate({ord("."): None, ord(","): "."}))


def parse_datetime(text, *formats):
    for date_format in formats:
        try:
            return datetime.strptime(text or "", date_format)
        except ValueError:
            continue
    return None


def day(text, date_format):
    parsed = parse_datetime(text, date_format)
    return parsed and parsed.date()


def round_to_cents(amount):
    return (
        None
        if amount is None
        else Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def total(rows, column):
    return sum(
        (round_to_cents(row[column]) for row in rows if row[column] is not None),
        Decimal("0.00"),
    )


def digest(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def grouped(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def nulls_first_key(*columns):
    """Return a sort key function that orders rows by the given columns, nulls first."""
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


def first_row_per_key(rows, key_columns, order_by):
    return [
        min(group, key=nulls_first_key(*order_by))
        for group in grouped(rows, *key_columns).values()
    ]


def distinct(rows, *columns):
    return [group[0] for group in grouped(rows, *columns).values()]


def first_true(**conditions):
    return next(name for name, is_true in conditions.items() if is_true)


def parse_ddl(ddl):
    return [tuple(column.split()) for column in ddl.split(",")]
