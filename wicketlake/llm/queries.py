"""Audit queries that run each corpus operator and summarize its output as counts and hashes.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic), each stored as ``<name>.parquet``.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from wicketlake.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    pii,
    secret_scan,
    token_counts,
    toxicity,
)
from wicketlake.llm.corpus import text_or_empty
from wicketlake.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the rule-based spans."""
    docs = _read(spark, data_dir, "documents")
    spans_df = pii.find_pii(docs, pii.fit_pii_model(docs))
    return _span_report(spans_df, ("email", "ip", "card", "phone"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum ID in its near-duplicate cluster."""
    components = near_dedup.find_components(_read(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram, with the quantile and truncated totals at each length."""
    return token_counts.length_histogram(
        _read(spark, data_dir, "documents"), default_tokenizer()
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is retained."""
    duplicates = exact_dedup.find_exact_duplicates(_read(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    return bpe.round_trip(
        _read(spark, data_dir, "documents"), default_tokenizer()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the rule-based spans."""
    docs = _read(spark, data_dir, "documents")
    spans_df = secret_scan.find_secrets(docs, secret_scan.fit_secret_tagger(docs))
    return _span_report(spans_df, tuple(secret_scan.PATTERNS))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    docs = _read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% from training."""
    docs = _read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit_toxicity_model(
        docs, _read(spark, data_dir, "labels").filter(~held_out)
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a hash of its cleaned text."""
    cleaned = line_dedup.remove_repeated_lines(_read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    docs = _read(spark, data_dir, "documents")
    overlaps = decontamination.find_overlaps(docs, _read(spark, data_dir, "benchmark"))
    return decontamination.overlap_report(docs, overlaps).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load ``VOCABULARY_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership. A null ``doc_id`` yields null, which excludes the row from training."""
    return crc32(col("doc_id").cast("string")) % of == fold


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _span_report(spans_df: DataFrame, counted_kinds: Sequence[str]) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in counted_kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
