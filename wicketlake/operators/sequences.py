"""Skew-tolerant running aggregates that can split a key's rows across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    isnotnull,
    lag,
    lead,
    lit,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from wicketlake.storage.scratch import materialize

# Keys with fewer rows than this are not worth splitting, however skewed the data is.
MIN_HEAVY_ROWS = 1000

_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class Fold:
    """An aggregate over consecutive rows that can be computed by merging partial aggregates."""

    of_row: Column
    """The partial aggregate for a single row."""
    of_earlier: Callable[[Column, WindowSpec], Column]
    """Merges the partial aggregates preceding the current row in an ordered window."""
    append: Callable[[Column, Column], Column]
    """Merges the partial aggregates of two adjacent row ranges."""

    @classmethod
    def total(cls, value: Column | str) -> "Fold":
        """Create a running sum, which is 0 for an empty window."""
        return cls(
            coalesce(value, lit(0)),
            lambda agg, order: coalesce(
                F.sum(agg).over(_preceding_window(order)), lit(0)
            ),
            lambda left, right: left + right,
        )

    @classmethod
    def count(cls) -> "Fold":
        return cls.total(lit(1))

    @classmethod
    def least(cls, value: Column) -> "Fold":
        """Create a running minimum, which is null for an empty window."""
        return cls(
            value, lambda agg, order: F.min(agg).over(_preceding_window(order)), F.least
        )

    @classmethod
    def last_values(cls, value: Column | str, length: int) -> "Fold":
        """Create a rolling array of the last ``length`` values, or all if there are fewer."""

        def tail(values: Column) -> Column:
            return reverse(F.slice(reverse(values), 1, length))

        def merge_preceding(agg: Column, order: WindowSpec) -> Column:
            trailing_window = order.rowsBetween(-max(length, 1), -1)
            return tail(flatten(collect_list(agg).over(trailing_window)))

        return cls(
            array(value), merge_preceding, lambda left, right: tail(concat(left, right))
        )


def aggregate_preceding_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add a column per fold that aggregates the preceding rows with the same keys.

    Keys must not be null, and ``order`` must have no ties. Uses a plain window unless a skewed key
    has more rows than an average shuffle partition.
    """
    rows = materialize(rows, "sequences")
    if _has_skewed_key(rows, keys):
        return _aggregate_in_blocks(rows, keys, order, folds)
    return rows.withColumns(
        _preceding_aggregates(folds, Window.partitionBy(*keys).orderBy(*order))
    )


def _has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    max_count, total = (
        rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return total is not None and max_count > max(total / num_partitions, MIN_HEAVY_ROWS)


def _aggregate_in_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], folds: dict[str, Fold]
) -> DataFrame:
    """Aggregate over evenly sized range partitions (blocks), so a skewed key spans many tasks.

    Windows run within each block. The carry-over from preceding blocks is computed from one row
    per key and block, then joined to the one key in each block that started in an earlier block.
    """
    # Range boundaries are sampled, so materialize the block IDs before use to keep them stable.
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )
    block_window = Window.partitionBy(_BLOCK_COLUMN, *keys).orderBy(*order)
    partial_df = materialize(partitioned, "blocks").withColumns(
        _preceding_aggregates(folds, block_window)
    )

    cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    carry_exprs = (
        fold.of_earlier(fold.append(col(name), fold.of_row), cross_block_window).alias(
            name
        )
        for name, fold in folds.items()
    )
    has_prev_block = lag(_BLOCK_COLUMN).over(cross_block_window).isNotNull()
    carry_df = (
        partial_df.withColumn(
            "_ends_block", lead(_BLOCK_COLUMN).over(block_window).isNull()
        )
        .filter("_ends_block")
        .select(
            _BLOCK_COLUMN,
            *keys,
            when(has_prev_block, struct(*carry_exprs)).alias(_CARRY_COLUMN)
        )
        .filter(isnotnull(_CARRY_COLUMN))
    )

    def apply_carry(name: str, fold: Fold) -> Column:
        merged = fold.append(col(_CARRY_COLUMN)[name], col(name))
        return when(isnotnull(_CARRY_COLUMN), merged).otherwise(col(name)).alias(name)

    return partial_df.join(carry_df, [_BLOCK_COLUMN, *keys], "left").select(
        *rows.columns, *(apply_carry(name, fold) for name, fold in folds.items())
    )


def _preceding_aggregates(
    folds: dict[str, Fold], order: WindowSpec
) -> dict[str, Column]:
    return {name: fold.of_earlier(fold.of_row, order) for name, fold in folds.items()}


def _preceding_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)
