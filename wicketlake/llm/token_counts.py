"""Exact token statistics from a histogram of document token counts.

The corpus is tokenized once and partially aggregated to document counts per length before the
shuffle. Suffix sums over that histogram give totals, quantiles and truncation at any context limit.
With T tokens there are fewer than sqrt(2 T) + 1 distinct lengths, so the histogram stays small.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    when,
)

from wicketlake.llm.bpe import Tokenizer, count_tokens
from wicketlake.storage.scratch import materialize

_LENGTHS_PER_BLOCK = 64


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per token count, ``n_tokens``. All input rows count; null text has length 0.

    ``n_docs`` documents have that length and ``docs_longer`` exceed it. With that length as the
    context limit, ``tokens_kept`` are retained and ``tokens_cut`` are truncated. ``quantile`` is
    the fraction of documents that fit, and ``next_length`` is the next larger observed length.
    ``total_docs`` and ``total_tokens`` are the same in every row.
    """
    lengths = count_tokens(docs.select("text"), tokenizer)
    counts = lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))
    return with_suffix_sums(materialize(counts, "lengths"))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Derive the remaining ``length_histogram`` columns from ``n_tokens`` and ``n_docs``.

    Running sums are partitioned by blocks of lengths, so the unpartitioned window only processes
    one row per block.
    """
    length = col("n_tokens")
    counts = counts.withColumns(
        {"block": floor(length / _LENGTHS_PER_BLOCK), "tokens": length * col("n_docs")}
    )

    def sum_preceding(col_name: str, window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(col_name).over(preceding_frame), lit(0))

    global_window = Window.orderBy(desc("block"))
    full_frame = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = counts.groupBy("block").agg(
        F.sum("n_docs").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.min(length).alias("least"),
    )
    blocks = blocks.select(
        "block",
        sum_preceding("docs", global_window).alias("docs_above"),
        sum_preceding("tokens", global_window).alias("tokens_above"),
        lag("least").over(global_window).alias("least_above"),
        F.sum("docs").over(full_frame).alias("total_docs"),
        F.sum("tokens").over(full_frame).alias("total_tokens"),
    )

    block_window = Window.partitionBy("block").orderBy(length.desc())
    n_longer = col("docs_above") + sum_preceding("n_docs", block_window)
    tokens_cut = (
        col("tokens_above") + sum_preceding("tokens", block_window) - length * n_longer
    )
    return counts.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        n_longer.alias("docs_longer"),
        (col("total_tokens") - tokens_cut).alias("tokens_kept"),
        tokens_cut.alias("tokens_cut"),
        ((col("total_docs") - n_longer) / col("total_docs")).alias("quantile"),
        coalesce(lag(length).over(block_window), "least_above").alias("next_length"),
        "total_docs",
        "total_tokens",
    )


def quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each ``share`` (0 to 1) of the documents."""
    exact_probs = array(
        *(lit(Decimal(str(p))).cast("decimal(13,12)") for p in probabilities)
    )
    cumulative_docs = col("total_docs") - col("docs_longer")
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    return (
        histogram.withColumn("share", explode(exact_probs))
        .filter((cumulative_docs - col("n_docs") < rank) & (rank <= cumulative_docs))
        .select(col("share").cast("double"), "n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_longer``, ``tokens_kept`` and ``tokens_cut`` per ``context_limit`` (>= 0)."""
    limit = col("context_limit")
    length = col("n_tokens")
    is_shortest = col("n_docs") + col("docs_longer") == col("total_docs")
    is_below_next_length = isnull("next_length") | (limit < col("next_length"))
    n_longer = when(limit < length, col("total_docs")).otherwise(col("docs_longer"))
    tokens_kept = col("tokens_kept") + (limit - length) * n_longer
    return (
        histogram.withColumn("context_limit", explode(lit(list(limits))))
        .filter(is_below_next_length & (is_shortest | (limit >= length)))
        .select(
            limit,
            n_longer.alias("docs_longer"),
            tokens_kept.alias("tokens_kept"),
            (col("total_tokens") - tokens_kept).alias("tokens_cut"),
        )
    )
