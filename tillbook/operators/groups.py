"""Grouping operators that use map-side partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(row_agg.alias("picked"), *extra_aggs)
    return aggregated.select(*keys, "picked.*", *aggregated.columns[len(keys) + 1 :])


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the minimum row per key, comparing ``columns`` in order with nulls first.

    The result contains the keys, those columns and any additional aggregates in ``extra_aggs``.
    """
    return _select_row_per_key(df, keys, F.min(struct(*columns)), extra_aggs)


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key, using the same ordering as ``min_row_per_key``."""
    return _select_row_per_key(df, keys, F.max(struct(*columns)), extra_aggs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls.

    Aggregating a union compares its inputs in a single shuffle, whereas a full outer join needs more.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rollup_with_totals(
    df: DataFrame, outer_key: str, inner_key: str, *measures: Column
) -> DataFrame:
    """Compute a two-level rollup that includes the grand total even for empty input.

    ``df`` is scanned twice, so pre-aggregate it by both keys.
    """
    subtotals = df.groupingSets(
        [[outer_key, inner_key], [outer_key]], outer_key, inner_key
    ).agg(*measures)
    return union_all(subtotals, df.agg(*measures))
