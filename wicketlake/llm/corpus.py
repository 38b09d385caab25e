"""Identify, batch and sample documents, and join findings back to them."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

_SAMPLING_RESOLUTION = 2**53


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a composite join key that distinguishes different texts with the same ``doc_id``.

    Using a struct also makes joins null-safe.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings``, which must be unique by ``key``, and add columns derived from it.

    ``build_columns`` receives the matching row as a struct, or null if there is no match.
    """
    temp_col = temp_column_name()
    nested_findings = findings.select(struct("*").alias(temp_col))
    joined = docs.join(nested_findings, document_key() == col(temp_col)["key"], "left")
    return joined.withColumns(build_columns(col(temp_col))).drop(temp_col)


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``findings``."""
    key_col = temp_column_name()
    keys = findings.select(col("key").alias(key_col))
    return docs.join(keys, document_key() == col(key_col), "left_anti")


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` in ``selected_keys``.

    Duplicates are pruned before the shuffle, and the join reuses that shuffle's partitioning.
    """
    key, rank = temp_column_name(), temp_column_name()
    ranked = docs.withColumn(key, document_key()).withColumn(
        rank, row_number().over(Window.partitionBy(key).orderBy("doc_id"))
    )
    keys = selected_keys.select(col("key").alias(key))
    return ranked.filter(col(rank) == 1).join(keys, key, "left_semi").drop(key, rank)


def split_by_id_descending(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into up to ``n_batches`` ranges of ``doc_id``: largest ids first, nulls last."""
    min_id, max_id = df.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is None:
        return [df]
    boundaries = {
        max_id - (max_id - min_id) * i // n_batches for i in range(1, n_batches)
    }
    batches = []
    for boundary in sorted(boundaries, reverse=True):
        batches.append(df.filter(col("doc_id") >= boundary))
        df = df.filter((col("doc_id") < boundary) | isnull("doc_id"))
    return [*batches, df]


def draw(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_SAMPLING_RESOLUTION)) / _SAMPLING_RESOLUTION


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting, by hash of ``doc_id``.

    Rows are prefiltered during the scan, so the final sort sees a small multiple of ``max_rows``.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    candidates = df.filter(draw("doc_id") < fraction)
    return candidates.orderBy(draw("doc_id"), *df.columns).limit(max_rows)


def excerpt(length: int) -> Column:
    """Extract up to ``length`` characters at an offset determined by the text's hash."""
    max_offset = greatest(F.length(text_or_empty()) - length, lit(0))
    start = floor(draw("text") * (max_offset + 1)).cast("int") + 1
    return make_valid_utf8(substring(text_or_empty(), start, length))
