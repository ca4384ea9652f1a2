"""Row-level helpers that do not shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    named_struct,
    posexplode,
    posexplode_outer,
    transform,
)


def make_struct(**fields: Column | str) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would then
    be evaluated once per reference. It cannot inline a generator's output.
    """
    return rows.select("*", inline(array(make_struct(**columns))))


def explode_with_position(
    rows: DataFrame,
    array_col: Column | str,
    position_col: str,
    item_col: str,
    outer: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position."""
    explode = posexplode_outer if outer else posexplode
    exploded = rows.select("*", explode(array_col).alias(position_col, item_col))
    return exploded.withColumn(position_col, col(position_col) + 1)
