"""Combine multiple DataFrames without joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames with unique keys and disjoint non-key columns into one row per key.

    Equivalent to a null-safe full outer join, but uses a single shuffle for all inputs.
    """
    unioned_df = union_by_name(dfs)
    aggregates = (
        F.max(name).alias(name) for name in unioned_df.columns if name not in keys
    )
    return unioned_df.groupBy(*keys).agg(*aggregates)
