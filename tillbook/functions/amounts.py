"""Parse, aggregate and format amounts. Unparseable text always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.functions.text import full_match_or_null

MONEY_TYPE = "decimal(20,2)"

# Enough decimal places to format the smallest double without an exponent.
_PLAIN_DOUBLE_FORMAT = "%.340f"


def plain_number(text: Column | str) -> Column:
    """Parse ``12`` or ``-3.50`` as a double. A plain cast would also accept ``1d`` and ``NaN``."""
    return full_match_or_null(text, r"[+-]?(?:\d++\.?\d*+|\.\d++)").cast("double")


def whole_number(text: Column | str) -> Column:
    return full_match_or_null(text, r"[+-]?\d++").try_cast("bigint")


def parse_counter(text: Column | str) -> Column:
    """Parse a printer counter of 1 to 18 digits. The limit keeps differences from overflowing."""
    return regexp_substr(text, lit(r"\A\d{1,18}\z")).cast("bigint")


def comma_amount(text: Column | str) -> Column:
    """Parse an amount with a decimal comma, e.g. ``17.668,15`` as 17668.15."""
    return plain_number(replace(replace(text, lit(".")), lit(","), lit(".")))


def parse_decimal_point_amount(text: Column | str) -> Column:
    """Parse an amount with a decimal point, e.g. ``1,234.50`` as 1234.5."""
    return plain_number(replace(text, lit(",")))


def amount_text(amount: Column) -> Column:
    """Format as the shortest decimal with a fractional digit and no exponent; ``None`` for null."""
    text = amount.cast("string")
    fixed_point = regexp_replace(
        format_string(_PLAIN_DOUBLE_FORMAT, amount), r"(?<=\d)0+$", ""
    )
    return (
        when(amount.isNull(), "None")
        .when(text.contains("E"), fixed_point)
        .otherwise(text)
    )


def cents(amount: Column | str) -> Column:
    """Round half up to cents as a decimal. Unlike double sums, decimal sums are order-independent."""
    return (col(amount) if isinstance(amount, str) else amount).try_cast(MONEY_TYPE)


def overflows_money_type(amount: Column | str) -> Column:
    """Return whether an amount overflows ``MONEY_TYPE``, which only happens if it was misparsed."""
    return isnotnull(amount) & isnull(cents(amount))


def sum_cents(amount: Column | str) -> Column:
    """Return the exact sum of amounts rounded to cents, ignoring nulls; 0 if there are no values.

    Returns null rather than an incorrect total if any amount or the sum overflows.
    """
    total = coalesce(F.sum(cents(amount)), lit(0)).try_cast(MONEY_TYPE)
    return when(~overflows_money_type(F.max(F.abs(amount))), total)


def sum_subtotals(subtotal: Column | str) -> Column:
    """Sum the results of ``sum_cents``, returning null if any of them is null."""
    return when(F.count(subtotal) == F.count("*"), sum_cents(subtotal))


def sum_counts(count: Column | str) -> Column:
    """Sum counts, ignoring nulls; 0 if there are no values."""
    return zeroifnull(F.sum(count))


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
