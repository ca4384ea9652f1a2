"""Parse receipt and day-close tenders into typed arrays and serialize them as ``medios_pago`` text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    sort_array,
    transform,
    zip_with,
)

from tillbook.extract.printer import AMOUNT_PATTERN, extract_amount
from tillbook.functions.amounts import amount_text, plain_number, whole_number
from tillbook.functions.text import INLINE_WHITESPACE, find, find_all, strip
from tillbook.operators.rows import let, make_struct

# The tender names that the chain's printers are programmed with.
KNOWN_TENDERS = (
    "MEGA - MAN",
    "MEGA",
    "UBII",
    "EFEC - DOLAR",
    "EFEC - BS",
    "ZELLE",
    "CXC",
    "BANESCO - PM",
    "BANESCO - DEB",
    "BANPLUS - CRED",
    "BANPLUS - DEB",
    "MERCAN - PM",
    "SALDO",
)

# Matches "UBII (#2)  Bs 515,00". The name is blank or ends in non-whitespace, so padding is scanned once.
_DAY_TENDER_PATTERN = rf"^({INLINE_WHITESPACE}++|.*?\S\s*+)\(#(\d+)\){AMOUNT_PATTERN}"
# Matches a day-close through its last tender, which is much cheaper than searching for the names.
_THROUGH_LAST_TENDER_PATTERN = rf"\A(?s:.*)\(#\d+\){AMOUNT_PATTERN}"
_STORED_TENDER_PATTERN = (
    r"\{'medio': '([^']*)', 'monto': (-?[0-9]+(?:\.[0-9]+)?|None)\}"
)


def parse_receipt_tenders(
    receipt: Column | str, tender_names: Sequence[str] = KNOWN_TENDERS
) -> Column:
    """Parse each line that starts with a known tender into ``(medio, monto)``, preserving order."""
    names_pattern = "|".join(map(re.escape, tender_names))
    pattern = rf"^{INLINE_WHITESPACE}*+({names_pattern}){INLINE_WHITESPACE}+Bs{INLINE_WHITESPACE}*([-\d.,]+)"
    return transform(
        find_all(receipt, pattern, 0),
        lambda line: make_struct(
            medio=find(line, pattern), monto=extract_amount(line, pattern, 2)
        ),
    )


def parse_day_tender_lines(report: Column | str) -> Column:
    """Parse each day-close tender line into ``(medio, n_payments, amount)``, accepting any name."""
    return transform(
        find_all(find(report, _THROUGH_LAST_TENDER_PATTERN, 0), _DAY_TENDER_PATTERN, 0),
        lambda line: make_struct(
            medio=strip(find(line, _DAY_TENDER_PATTERN)),
            n_payments=whole_number(find(line, _DAY_TENDER_PATTERN, 2)),
            amount=extract_amount(line, _DAY_TENDER_PATTERN, 3),
        ),
    )


def deduplicate_tenders(lines: Column) -> Column:
    """Deduplicate by name, keeping the position of the first occurrence and the values of the last."""

    def deduplicate_sorted(rows: Column) -> Column:
        def find_group_boundaries(offset: int) -> Column:
            return F.filter(
                rows,
                lambda row, i: ~row["name"].eqNullSafe(get(rows, i + offset)["name"]),
            )

        first_rows = find_group_boundaries(-1)
        last_rows = find_group_boundaries(1)
        return zip_with(
            first_rows,
            last_rows,
            lambda first, last: make_struct(at=first["at"], line=last["line"]),
        )

    indexed = transform(
        lines, lambda line, i: make_struct(name=line["medio"], at=i, line=line)
    )
    return sort_array(let(sort_array(indexed), deduplicate_sorted))["line"]


def _joined(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))


def _escape_name(name: Column) -> Column:
    return regexp_replace(name, r"['\\]", r"\\$0")


def serialize_receipt_tenders(tenders: Column | str) -> Column:
    """Serialize receipt tenders as ``[{'medio': 'UBII', 'monto': 12.55}]``."""

    def format_entry(tender: Column) -> Column:
        name = _escape_name(tender["medio"])
        amount = amount_text(tender["monto"])
        return _joined("{'medio': '", name, "', 'monto': ", amount, "}")

    return _joined("[", array_join(transform(tenders, format_entry), ", "), "]")


def serialize_day_tenders(tenders: Column | str) -> Column:
    """Serialize day-close tenders as ``{'UBII': {'count': 2, 'amount': 515.0}}``."""

    def format_entry(tender: Column) -> Column:
        name = _escape_name(tender["medio"])
        amount = amount_text(tender["amount"])
        count = coalesce(tender["n_payments"].cast("string"), lit("None"))
        return _joined("'", name, "': {'count': ", count, ", 'amount': ", amount, "}")

    return _joined("{", array_join(transform(tenders, format_entry), ", "), "}")


def deserialize_receipt_tenders(medios_pago: Column | str) -> Column:
    """Parse a receipt's stored ``medios_pago`` text into an array of ``(medio, monto)``."""
    return zip_with(
        find_all(medios_pago, _STORED_TENDER_PATTERN, 1),
        find_all(medios_pago, _STORED_TENDER_PATTERN, 2),
        lambda name, amount: make_struct(medio=name, monto=plain_number(amount)),
    )
