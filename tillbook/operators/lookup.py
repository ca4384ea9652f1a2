"""A salted join that spreads hot keys across tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

ROWS_PER_SHARD = 50_000

# Caps the broadcast size. Any key beyond this limit accounts for under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SHARDS = 10_000


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Left-join ``df``, whose rows must be distinct, to ``lookup_df``, which has one row per key.

    Rows with a hot key are salted across shards, and only the lookup rows of hot keys are replicated.
    ``df`` is scanned twice, the first time for its join keys only.
    """
    keys = list(keys)
    required_shards = least(ceil(count("*") / rows_per_shard), lit(MAX_SHARDS))
    shard_counts = (
        df.groupBy(*keys).agg(required_shards.alias("shards")).filter("shards > 1")
    )
    hot_keys = broadcast(
        shard_counts.orderBy(desc("shards"), *keys).limit(MAX_HOT_KEYS)
    )

    num_shards = coalesce("shards", lit(1))
    has_null_key = reduce(or_, map(isnull, keys))
    salt = pmod(
        xxhash64(*df.columns), when(has_null_key, MAX_SHARDS).otherwise(num_shards)
    )
    all_salts = explode(sequence(lit(0), num_shards - 1))

    salted = df.join(hot_keys, keys, "left").withColumn("shard", salt)
    replicated = lookup_df.join(hot_keys, keys, "left").withColumn("shard", all_salts)
    return (
        salted.drop("shards")
        .join(replicated.drop("shards"), [*keys, "shard"], "left")
        .drop("shard")
    )
