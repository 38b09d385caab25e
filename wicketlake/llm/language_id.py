"""Identify languages with a byte-level bidirectional GRU.

The network is trained on excerpts from a bounded sample of labelled documents. At inference, each
full text is split into consecutive windows and every byte is classified. Document probabilities are
averaged over bytes, so for mixed text they estimate each language's share. No shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.adam import minimize
from wicketlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    to_utf8_buffers,
)
from wicketlake.llm.corpus import (
    draw,
    excerpt,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from wicketlake.llm.gru import PADDING, ByteGru

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MIN_SCORE = 0.5

_WINDOWS_PER_BATCH = 1024
_PREDICTION_SCHEMA = "lang_pred string, score double, probabilities array<double>"


@dataclass(frozen=True)
class TrainingSettings:
    max_documents: int = 8000
    """Maximum size of the training sample, split equally across languages."""
    excerpt_length: int = 512
    window_bytes: int = 64
    units: int = 8
    steps: int = 300
    windows_per_step: int = 48
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru
    window_bytes: int

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        windows, text_indices = _split_byte_windows(texts, self.window_bytes)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                sums,
                text_indices[batch],
                self.network.probabilities(windows[batch].T).sum(0).T,
            )
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        can_classify = has_letter & (self.languages != [UNDETERMINED])
        means = (
            can_classify[:, None]
            * sums
            / sums.sum(axis=1, keepdims=True).clip(min=1e-9)
        )
        labels = np.where(
            can_classify, np.array(self.languages)[means.argmax(axis=1)], UNDETERMINED
        )
        probabilities = to_list_array(
            means.ravel(), len(self.languages) * np.arange(len(texts) + 1)
        )
        return pa.StructArray.from_arrays(
            [labels, means.max(axis=1), probabilities],
            ["lang_pred", "score", "probabilities"],
        )


def fit_language_model(
    labelled: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on rows with a ``lang`` and a letter. If there are none, the model predicts ``und``."""
    sample = _stratified_sample(labelled, settings)
    rng = np.random.default_rng(settings.seed)
    if not len(sample):
        return LanguageModel([UNDETERMINED], ByteGru(1, 1, rng), settings.window_bytes)

    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    windows, text_indices = _split_byte_windows(
        sample["text"].combine_chunks(), settings.window_bytes
    )
    labels = labels[text_indices]
    sampling_probs = 1 / np.bincount(labels)[labels]
    sampling_probs /= sampling_probs.sum()
    network = ByteGru(settings.units, len(languages), rng)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.choice(
            len(labels), settings.windows_per_step, p=sampling_probs
        )
        return network.gradients(windows[batch_indices].T, labels[batch_indices])

    minimize(network.parameters(), compute_gradients, settings.steps, rate=0.03)
    return LanguageModel(languages.tolist(), network, settings.window_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and the ``probabilities`` of all ``model.languages``.

    Only the text column is read. Text that is null or has no letters is labelled ``und`` with a
    score of 0. Ties between languages are broken alphabetically.
    """
    return with_struct_fields(
        docs, map_text_batches(text_or_empty(), model.predict, _PREDICTION_SCHEMA)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents that contain a letter and have a language score of at least ``min_score``.

    If the model had no training data, only documents without letters are dropped.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    score_col = temp_column_name()
    scored = docs.withColumn(
        score_col,
        map_text_batches(text_or_empty(), model.predict, _PREDICTION_SCHEMA)["score"],
    )
    return scored.filter((col(score_col) >= min_score) & (col(score_col) > 0)).drop(
        score_col
    )


def _stratified_sample(labelled: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Sample each language at its own rate during the scan, so rare languages are retained."""
    labelled = labelled.select("doc_id", "text", "lang").filter(isnotnull("lang"))
    lang_counts = (
        labelled.groupBy("lang").count().limit(settings.max_documents + 1).toArrow()
    )
    if len(lang_counts) > settings.max_documents:
        raise ValueError("There are more languages than max_documents")
    sample_rank = draw("doc_id", "text") * col("count")
    return (
        labelled.join(
            broadcast(labelled.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter(sample_rank < settings.max_documents / max(len(lang_counts), 1))
        .select(
            sample_rank.alias("place"),
            "lang",
            excerpt(settings.excerpt_length).alias("text"),
        )
        .filter(col("text").rlike(r"\p{L}"))
        .orderBy("place", "lang", "text")
        .limit(settings.max_documents)
        .toArrow()
    )


def _split_byte_windows(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return right-padded windows of ``width`` bytes and the source text index of each window."""
    data, offsets = to_utf8_buffers(texts.cast(pa.string()))
    window_counts = -(np.diff(offsets) // -width)
    padded = np.full(width * window_counts.sum(), PADDING, np.int16)
    for target, start, stop in zip(
        width * lengths_to_offsets(window_counts), offsets, offsets[1:]
    ):
        padded[target : target + stop - start] = data[start:stop]
    return padded.reshape(-1, width), np.repeat(np.arange(len(texts)), window_counts)
