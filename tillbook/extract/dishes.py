"""Parse the dishes listed on receipts and delivery orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import split, transform, upper

from tillbook.functions.amounts import comma_amount
from tillbook.functions.text import LINE_FLAGS, find, strip
from tillbook.operators.rows import make_struct

# Match "2x AREPA REINA (G)   Bs 120,00" on a receipt and "2 Arepa reina" in an order.
_RECEIPT_LINE_PATTERN = r"\A([0-9]{1,9})x\s+(.+)\s\([A-Z]\)\s++Bs\s*+([-\d.,]++)\z"
_ORDER_ITEM_PATTERN = r"\A([0-9]{1,9})\s++(.++)\z"


def _split_and_filter(text: Column | str, separator: str, pattern: str) -> Column:
    items = transform(split(text, separator), lambda item: strip(item))
    return F.filter(items, lambda item: item.rlike(LINE_FLAGS + pattern))


def _parse_dish(item: Column, pattern: str, **extra_fields: Column) -> Column:
    units = find(item, pattern)
    name = find(item, pattern, 2)
    return make_struct(
        dish=upper(strip(name)), units=units.cast("long"), **extra_fields
    )


def parse_receipt_dishes(receipt: Column | str) -> Column:
    """Parse each dish line of a receipt into ``(dish, units, amount)``, upper-casing the name."""
    return transform(
        _split_and_filter(receipt, "\n", _RECEIPT_LINE_PATTERN),
        lambda line: _parse_dish(
            line,
            _RECEIPT_LINE_PATTERN,
            amount=comma_amount(find(line, _RECEIPT_LINE_PATTERN, 3)),
        ),
    )


def parse_order_dishes(articulos: Column | str) -> Column:
    """Parse each item of an order's comma-separated list into ``(dish, units)``."""
    return transform(
        _split_and_filter(articulos, ",", _ORDER_ITEM_PATTERN),
        lambda item: _parse_dish(item, _ORDER_ITEM_PATTERN),
    )
