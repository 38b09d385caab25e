from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import documents, numeric_gradient
from wicketlake.llm import queries
from wicketlake.llm.gru import PADDING, ByteGru
from wicketlake.llm.language_id import (
    TrainingSettings,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["lang"]))

    rows = queries.languages(spark, corpus_dir).collect()

    assert len(rows) == len(corpus) and all(0 <= row.score <= 1 for row in rows)
    for row in rows:
        assert row.doc_id is None or row.held_out == (
            crc32(str(row.doc_id).encode()) % 5 == 0
        )
    eval_rows = [row for row in rows if row.held_out and labels[row.doc_id]]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in eval_rows]) > 0.98
    no_letter_ids = {
        doc_id for doc_id, text in corpus if not any(map(str.isalpha, text or ""))
    }
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == no_letter_ids


def test_scores_full_text_and_drops_mixed_language_documents(spark):
    samples = {"el": "αβγ δεζ ", "en": "abc def ", "ru": "где жзи "}
    labelled = [(n, text * 9, lang) for n in range(9) for lang, text in samples.items()]
    labelled = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
    model = fit_language_model(labelled, TrainingSettings(steps=60))
    english_then_russian = samples["en"] * 7000 + samples["ru"] * 12_000
    mixed_text = samples["en"] * 70 + samples["ru"] * 40 + samples["el"] * 40
    docs = documents(spark, [english_then_russian, mixed_text, "123", None])

    prediction = identify_languages(docs, model).filter("doc_id = 0").first()

    assert prediction.lang_pred == "ru"
    assert prediction.probabilities == pytest.approx([0, 0.25, 0.75], abs=0.03)
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        0
    ]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(units=2, classes=3, random=rng)
    for name, values in vars(network).items():
        setattr(network, name, rng.standard_normal(values.shape))
    windows = np.array([[1, 2], [2, 0], [0, PADDING], [1, PADDING]])
    labels = np.array([2, 0])

    def loss():
        label_probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(label_probs[windows != PADDING]).mean()

    for values, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        assert gradient == pytest.approx(numeric_gradient(loss, values), abs=1e-5)
