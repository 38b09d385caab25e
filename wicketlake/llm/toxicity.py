"""Score toxicity by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Every word window
(n-gram) of every document is compressed with both, and a window that compresses much better with
the toxic dictionary indicates toxicity. The required savings and number of such windows are
calibrated on a 25% holdout of the labelled documents, using dictionaries trained on the rest.

A toxic document is mostly non-toxic text, so the toxic dictionary is trained only on the windows
that discriminate between the two classes. Scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.batches import to_list_array, map_text_batches, split_words
from wicketlake.llm.corpus import bounded_sample, draw, temp_column_name, text_or_empty
from wicketlake.llm.logistic import fit_logistic
from wicketlake.storage.scratch import working_copy

register_pickle_by_value(__name__)

MIN_SCORE = 0.3
THRESHOLDS = (0.2, 0.4, 0.6, 0.8, 0.95)
"""Minimum relative savings from the toxic dictionary for a window to count in each feature."""

# Zstandard stores very short input uncompressed. This padding ensures every window is compressed.
_LEAD = bytes(range(1, 5))
_TAIL = bytes(range(14, 26))
_NUM_PADDING_FRAMES = 32
# Many windows share a prefix, and only a binary tree search reliably finds the longest match.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "search_log": 6,
    "min_match": 6,
    "hash_log": 16,
    "chain_log": 18,
    "window_log": 18,
}
# Windows are deduplicated per slice before compression, so larger slices are more efficient.
_SLICE_BYTES = 16 * 2**20
_CALIBRATION_FRACTION = 0.25
# The prior assumes a document is unlikely to be toxic unless windows reach the highest threshold.
_PRIOR_WEIGHTS = (-2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2.5)


@dataclass(frozen=True)
class TrainingConfig:
    max_documents: int = 12_000
    """Maximum number of labelled documents to sample."""
    window_words: int = 1
    max_windows: int = 3000
    """Maximum number of windows used to train each dictionary."""
    min_evidence: float = 6.0
    """Minimum log-likelihood ratio for a window to count as overrepresented in toxic documents."""


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, toxic: Sequence[str], ordinary: Sequence[str]) -> "Dictionaries":
        return cls(_train_zstd_dictionary(toxic), _train_zstd_dictionary(ordinary))

    def savings(self, windows: pa.BinaryArray) -> np.ndarray:
        """Return each window's relative size reduction with the toxic vs. the ordinary dictionary.

        The result is 0 if the toxic dictionary does not compress the window below its raw size.
        """
        toxic_sizes = _compressed_lengths(self.toxic, windows)
        is_smaller = toxic_sizes < pc.binary_length(windows).to_numpy()
        ordinary_sizes = toxic_sizes.copy()
        ordinary_sizes[is_smaller] = _compressed_lengths(
            self.ordinary, windows.filter(is_smaller)
        )
        return (ordinary_sizes - toxic_sizes) / ordinary_sizes.clip(min=1)

    def evidence(self, texts: pa.StringArray) -> np.ndarray:
        """Return a feature vector for each string of space-separated windows.

        The features are an intercept, then ``log1p`` of the total and per-threshold window counts.
        """
        unique_windows, indices, offsets = split_words(texts)
        savings = self.savings(unique_windows)[indices]
        hit_offsets = (
            np.flatnonzero(savings >= t).searchsorted(offsets) for t in THRESHOLDS
        )
        counts = np.diff([offsets, *hit_offsets]).T
        return np.column_stack([np.ones(len(texts)), np.log1p(counts)])


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    weights: list[float]
    window_words: int


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored. Texts are deduplicated and treated as toxic if any of their
    labels is 1. Without labels, every document gets the same low score.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sampled_labels = broadcast(bounded_sample(labels, config.max_documents))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    is_holdout = (draw("text") < _CALIBRATION_FRACTION).alias("calibrates")
    windows = _word_windows(config.window_words).alias("windows")
    with working_copy(texts.select("toxic", is_holdout, windows)) as examples:
        train_dicts = _train_dictionaries(examples.filter("NOT calibrates"), config)
        holdout = examples.filter("calibrates")
        rows = sorted(
            holdout.select(
                _compression_features(train_dicts, col("windows")), "toxic"
            ).collect()
        )
        final_dicts = _train_dictionaries(examples, config)

    prior = np.array(_PRIOR_WEIGHTS)
    features = np.array([row[0] for row in rows]).reshape(-1, len(prior))
    targets = np.array([row.toxic for row in rows])
    weights = fit_logistic(features, targets, np.ones(len(rows)), prior, pull=0.5)
    return ToxicityModel(final_dicts, weights.tolist(), config.window_words)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (estimated toxicity probability) and ``predicted`` (1 if >= ``min_score``).

    Only the text column is read. Text that is null or has no words scores 0.
    """
    temp_col = temp_column_name()
    features = col(temp_col)
    log_odds = sum(weight * features[i] for i, weight in enumerate(model.weights))
    scored = (
        docs.withColumn(
            temp_col,
            _compression_features(
                model.dictionaries, _word_windows(model.window_words)
            ),
        )
        .withColumn(
            "score", when(features[1] > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
        )
        .drop(temp_col)
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def _word_windows(width: int) -> Column:
    """Build a lowercase window starting at each word. Long words are split every 24 characters."""
    words = regexp_extract_all(
        lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]{1,24}"), 0
    )
    if width == 1:
        return words
    window_pattern = f"(?=((?:[^_]+_){{0,{width - 1}}}[^_]+))[^_]+"
    return regexp_extract_all(array_join(words, "_"), lit(window_pattern), 1)


def _compression_features(dictionaries: Dictionaries, windows: Column) -> Column:
    def extract_features(texts: pa.StringArray) -> pa.ListArray:
        features = dictionaries.evidence(texts)
        return to_list_array(
            features.ravel(), features.shape[1] * np.arange(len(texts) + 1)
        )

    return map_text_batches(
        array_join(windows, " "), extract_features, "array<double>", _SLICE_BYTES
    )


def _train_dictionaries(examples: DataFrame, config: TrainingConfig) -> Dictionaries:
    occurrences = examples.select(
        "toxic", explode(array_distinct("windows")).alias("window")
    )
    counts = occurrences.groupBy("window").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("ordinary")
    )
    toxic = col("toxic")
    ordinary = col("ordinary")
    with working_copy(counts) as counts:
        base_rate = (
            counts.agg((F.sum(toxic) + 1) / (F.sum(toxic + ordinary) + 2)).first()[0]
            or 0.5
        )
        toxic_rate = toxic / (toxic + ordinary)
        llr = toxic * log(toxic_rate / base_rate) + coalesce(
            ordinary * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
        )
        is_discriminative = (toxic_rate > (1 + base_rate) / 2) & (
            llr >= config.min_evidence
        )

        def collect_top_windows(df: DataFrame, score: Column) -> list[str]:
            top_windows = df.orderBy(score.desc(), "window").limit(config.max_windows)
            return [row.window for row in top_windows.collect()]

        return Dictionaries.train(
            collect_top_windows(counts.filter(is_discriminative), llr),
            collect_top_windows(
                counts.filter(~is_discriminative & (ordinary > 0)), ordinary
            ),
        )


def _train_zstd_dictionary(windows: Sequence[str]) -> bytes:
    """Train a Zstandard dictionary large enough to hold all windows.

    The trainer requires a minimum amount of input and truncates the last new content in it. Empty
    padding frames and a trailing sentinel window that cannot occur in any text work around both.
    """
    padded = [*[""] * _NUM_PADDING_FRAMES, *windows, "\0"]
    samples = [_LEAD + window.encode() + _TAIL for window in padded]
    dict_size = 2 * sum(map(len, samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=dict_size // 2, d=8, split_point=1.0
    ).as_bytes()


def _compressed_lengths(dictionary: bytes, windows: pa.BinaryArray) -> np.ndarray:
    """Return each window's compressed size in bytes, excluding frame and padding overhead."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        compression_params=zstandard.ZstdCompressionParameters(**_ZSTD_SEARCH_PARAMS),
    )
    padded = np.asarray(pc.binary_join_element_wise(_LEAD, windows, _TAIL, b""))
    lengths = np.fromiter(map(len, map(compressor.compress, padded)), int, len(padded))
    return lengths - len(compressor.compress(_LEAD + _TAIL))
