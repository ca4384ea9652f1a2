"""Feed definitions: the file name pattern, parser and target table of each feed.

To load a new file type, add a ``Feed`` to the list passed to a job.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import upper

from tillbook import tables
from tillbook.extract import sheets
from tillbook.extract.csv_statements import parse_csv_statements
from tillbook.extract.day_closes import parse_day_closes
from tillbook.extract.json_statements import parse_json_statements
from tillbook.extract.receipts import CREDIT_NOTE, INVOICE, parse_journals
from tillbook.storage.warehouse import Table


class UnknownFeedError(ValueError):
    """Raised when a request names feeds that do not exist."""


@dataclass(frozen=True)
class Feed:
    """A source file type. ``names`` is a regex that must match the entire upper-cased file name.

    ``position`` is the column that numbers a file's records. ``fallback_names`` is used only if a
    message has no file matching ``names``. ``code`` is an alias for ``name`` in requests.
    """

    name: str
    names: str
    parse: Callable[[DataFrame], DataFrame]
    table: Table
    position: str | None = None
    fallback_names: str | None = None
    code: str | None = None


def name_matches(filename: Column | str, pattern: str) -> Column:
    return upper(filename).rlike(rf"(?s)\A(?:{pattern})\z")


def _workbook_feed(
    name: str, keyword: str, layout: sheets.SheetLayout, table: Table, **kwargs
) -> Feed:
    parse = partial(sheets.parse_sheets, layout=layout)
    return Feed(name, rf".*{keyword}.*\.XLSX?", parse, table, "row_no", **kwargs)


DAY_CLOSES = Feed("z", r"REPZ.*\.TXT", parse_day_closes, tables.Z_REPORTS, code="repz")
INVOICES = Feed(
    "facturas",
    r"FAC.*\.TXT",
    partial(parse_journals, kind=INVOICE),
    tables.INVOICES,
    "receipt_no",
    code="fact",
)
CREDIT_NOTES = Feed(
    "nc",
    r"(NDC|NC).*\.TXT",
    partial(parse_journals, kind=CREDIT_NOTE),
    tables.CREDIT_NOTES,
    "receipt_no",
)
SETTLEMENTS = _workbook_feed(
    "ubii", "LIQUIDACION", sheets.SETTLEMENTS_LAYOUT, tables.UBII_SETTLEMENTS
)
ORDERS = _workbook_feed(
    "pedidosya",
    "ORDERDETAILS",
    sheets.LAKE_ORDERS_LAYOUT,
    tables.DELIVERY_ORDERS,
    code="pdya",
)
GATEWAY = _workbook_feed(
    "megasoft",
    "TRANSACCIONES",
    sheets.GATEWAY_LAYOUT,
    tables.MEGASOFT_TRANSACTIONS,
    code="mega",
)
JSON_STATEMENTS = Feed(
    "credicard",
    r".*\.JSON",
    partial(parse_json_statements, reject_bad_dates=True),
    tables.CREDICARD_TRANSACTIONS,
    "row_no",
)

MAIL_CREDIT_NOTES = replace(
    CREDIT_NOTES, names=r"NDC.*\.TXT", fallback_names=r"NC.*\.TXT"
)
MAIL_ORDERS = replace(
    ORDERS, parse=partial(sheets.parse_sheets, layout=sheets.MAIL_ORDERS_LAYOUT)
)
MAIL_JSON_STATEMENTS = replace(
    JSON_STATEMENTS, parse=partial(parse_json_statements, reject_bad_dates=False)
)
BATCH_DETAILS = _workbook_feed(
    "ubii", "DETALLES_LOTE", sheets.BATCH_DETAILS_LAYOUT, tables.UBII_TRANSACTIONS
)
CSV_STATEMENTS = Feed(
    "platco",
    r".*TRANSACCIONESREALIZADAS.*\.CSV",
    parse_csv_statements,
    tables.PLATCO_TRANSACTIONS,
    "record_no",
)

# A lake file is routed to the first feed whose pattern matches its name.
LAKE_FEEDS = (
    DAY_CLOSES,
    INVOICES,
    CREDIT_NOTES,
    SETTLEMENTS,
    ORDERS,
    GATEWAY,
    JSON_STATEMENTS,
)

# When feeds share a processed marker, a message is routed to the first that can fetch files from it.
MAIL_FEEDS = (
    DAY_CLOSES,
    INVOICES,
    MAIL_CREDIT_NOTES,
    GATEWAY,
    MAIL_ORDERS,
    BATCH_DETAILS,
    MAIL_JSON_STATEMENTS,
    CSV_STATEMENTS,
)

# By default batch details and CSV statements load only from mail, and settlements only from the
# lake. Use these lists to load every format from either source.
ALL_LAKE_FEEDS = (
    *LAKE_FEEDS,
    replace(BATCH_DETAILS, name="ubii_lotes"),
    CSV_STATEMENTS,
)
ALL_MAIL_FEEDS = (*MAIL_FEEDS, replace(SETTLEMENTS, name="ubii_liquidaciones"))


def feeds_sharing_tables(feeds: Sequence[Feed]) -> dict[str, list[str]]:
    """Map each feed name a ledger may contain to the names in ``feeds`` with the same target table."""
    names_by_feed: dict[str, set[str]] = {}
    for other in (*feeds, *ALL_LAKE_FEEDS, *ALL_MAIL_FEEDS):
        names_by_feed.setdefault(other.name, set()).update(
            f.name for f in feeds if f.table == other.table
        )
    return {name: sorted(names) for name, names in names_by_feed.items()}


def select_feeds(feeds: Sequence[Feed], names: Iterable[str] = ()) -> list[Feed]:
    """Filter feeds by case-insensitive name or code, preserving order; return all if none are named."""
    requested = {name.lower() for name in names}
    unknown = requested - {alias for feed in feeds for alias in (feed.name, feed.code)}
    if unknown:
        known = sorted(feed.name for feed in feeds)
        raise UnknownFeedError(f"Unknown feeds {sorted(unknown)}; choose from {known}.")
    return [
        feed for feed in feeds if not requested or requested & {feed.name, feed.code}
    ]
