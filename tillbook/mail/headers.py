"""Parse the sender and date from message headers."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    try_element_at,
    when,
)

from tillbook.functions.dates import DAY_FIRST_ENGLISH, parse_date
from tillbook.functions.text import normalize_whitespace
from tillbook.operators.rows import compute_once

BankSenders = Mapping[str, Sequence[str]]

# Placeholder addresses; each deployment supplies its banks' real sender addresses.
BANK_SENDERS: BankSenders = {
    "CHASE": ("alerts@bank-a.example", "notify@bank-a.example"),
    "WELLS_FARGO": ("avisos@bank-b.example",),
    "BOFA": ("banca@bank-c.example", "servicio@bank-c.example"),
}

# Matches "Sun, 29 Mar 2026 23:30:00 -0400 (VET)"; weekday, seconds, time zone and comment are optional.
_MAIL_DATE = (
    r"\A\s*(?:[A-Za-z]+,?\s*)?(\d\d?\s+[A-Za-z]{3}\s+\d{4})"
    r"\s+(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
    r"\s*+(?:[+-](?:[01]\d|2[0-3])\d\d|[A-Za-z]+)?\s*+(?:\(.*\))?\s*+\z"
)


def get_header(name: str) -> Column:
    """Return the value of the message's last header with this name (case-insensitive)."""
    matching = F.filter(
        "payload.headers", lambda header: lower(header["name"]) == name.lower()
    )
    return try_element_at(matching, lit(-1))["value"]


def with_headers(
    messages: DataFrame, run_date: date, bank_senders: BankSenders = BANK_SENDERS
) -> DataFrame:
    """Add ``sender``, ``msg_date``, ``date_ok`` and ``banco``.

    The date comes from the Date header, in the sender's time zone. It falls back to ``run_date``
    if the header is missing or invalid.
    """
    parsed = compute_once(
        messages,
        sender=lower(coalesce(get_header("From"), lit(""))),
        msg_date=parse_date(
            normalize_whitespace(regexp_extract(get_header("Date"), _MAIL_DATE, 1)),
            DAY_FIRST_ENGLISH,
        ),
    )
    bank_matches = [
        when(contains("sender", lit(address.lower())), bank)
        for bank, addresses in bank_senders.items()
        for address in addresses
    ]
    return parsed.withColumns(
        {
            "date_ok": isnotnull("msg_date"),
            "msg_date": coalesce("msg_date", lit(run_date.isoformat()).cast("date")),
            "banco": coalesce(*bank_matches, lit(None).cast("string")),
        }
    )
