"""Deduplicate rows by key, keeping the best-ranked row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, isnull, min_by, struct, unix_micros


def deduplicate_by_rank(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the full row with the lowest ``rank`` for each key.

    Partial aggregation shuffles one candidate per key and task, regardless of the number of
    duplicates, and the aggregation also supports streaming. The row is packed into one struct,
    so all consumers within a query reuse the same shuffle and Spark computes it once.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), rank).alias("preferred")
    )
    return deduped_df.select(*keys, "preferred.*")


def newest_first(timestamp_col: str) -> Column:
    """Return a sort key that orders timestamps descending."""
    return -unix_micros(timestamp_col)


def highest_first(column: str) -> Column:
    """Return a sort key that orders integers descending, with nulls last."""
    return struct(isnull(column).alias("is_null"), bitwise_not(column).alias("inverse"))


def nulls_last(column: str) -> Column:
    """Return a sort key that orders values ascending, with nulls last."""
    return struct(isnull(column).alias("is_null"), column)
