"""Reference implementations for reconciliations, reports and live tables."""

import re

from tests.brute_force import files
from tests.brute_force.values import (
    round_to_cents,
    day,
    distinct,
    grouped,
    total,
)

_PROVENANCE_COLUMNS = {
    "etiqueta",
    "filename",
    "gmail_msg_id",
    "part_no",
    "row_no",
    "record_no",
}


def full_outer_join_groups(key_columns, left, right):
    """Yield ``(key as a dict, left rows, right rows)`` for each join key present on either side."""
    for key in left.keys() | right.keys():
        yield dict(zip(key_columns, key, strict=True)), left.get(key, []), right.get(
            key, []
        )


def deduplicate_resent_rows(rows, *extra_key_columns):
    return (
        distinct(rows, *(rows[0].keys() - _PROVENANCE_COLUMNS), *extra_key_columns)
        if rows
        else []
    )


def _parse_counter(text):
    return int(text) if text is not None and len(str(text)) <= 18 else None
