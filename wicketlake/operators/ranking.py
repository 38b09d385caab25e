"""Rankings, top-N lists and group leaders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    min_by,
    rank,
    row_number,
    sort_array,
    struct,
)

from wicketlake.operators.preference import highest_first


def top_n(
    df: DataFrame,
    score_col: str,
    name_col: str,
    limit: int | None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position`` by descending score, then name, and keep ``limit`` rows per group.

    Spark applies the limit in each task before the shuffle, so only candidate rows are shuffled.
    """
    window = Window.partitionBy(*within).orderBy(desc(score_col), name_col)
    ranked_df = df.withColumn("position", row_number().over(window))
    return ranked_df if limit is None else ranked_df.filter(col("position") <= limit)


def leader(name_col: str, score_col: str) -> Column:
    """Return an aggregate for the highest-scoring name, breaking ties by ascending name."""
    return min_by(name_col, struct(highest_first(score_col), name_col))


def joint_leaders(
    df: DataFrame, score_col: str, name_col: str, within: Sequence[str]
) -> DataFrame:
    """Return ``leaders`` per group: the sorted, comma-separated names tied for the top score."""
    window = Window.partitionBy(*within).orderBy(desc(score_col))
    names = array_join(sort_array(collect_list(name_col)), ", ")
    leaders_df = df.withColumn("rank", rank().over(window)).filter(col("rank") == 1)
    return leaders_df.groupBy(*within).agg(names.alias("leaders"))
