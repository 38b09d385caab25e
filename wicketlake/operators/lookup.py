"""Skew-tolerant joins with per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, count, struct

_KEY = "_lookup_key"
_SIZE = "_lookup_size"


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per key.

    Adaptive query execution splits skewed partitions across tasks, but only if both sides come
    directly from a shuffle. A plain join would reuse the partitioning of the aggregate behind
    ``lookup_df`` and miss that optimization. Using a single struct as the join key prevents this.
    """
    join_key = struct(*keys).alias(_KEY)
    keyed_lookup_df = lookup_df.select("*", join_key).drop(*keys)
    return df.select("*", join_key).join(keyed_lookup_df, _KEY, "left").drop(_KEY)


def aggregate_and_anti_join(
    grouped: GroupedData, existing: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return ``key`` and ``aggregates`` for the groups whose key is not in ``existing``.

    The optimizer would push a plain anti join below the aggregate, shuffling every row of a skewed
    key to one task. An always-true predicate on the group size prevents that pushdown.
    """
    summary = grouped.agg(count("*").alias(_SIZE), *aggregates)
    condition = (col(key) == col(_KEY)) & (col(_SIZE) > 0)
    return summary.join(
        existing.select(col(key).alias(_KEY)), condition, "left_anti"
    ).drop(_SIZE)
