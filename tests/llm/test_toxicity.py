"""The insults in these tests are synthetic."""

import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import documents, get_executed_plan, write_corpus
from wicketlake.llm import queries
from wicketlake.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_precision_and_recall_exceed_threshold(spark, sample_dir):
    large_sample_dir = Path(sample_dir).with_name("sf0.1")
    labels = pq.read_table(large_sample_dir / "labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))

    scores_df = queries.toxicity_scores(spark, str(large_sample_dir))

    assert get_executed_plan(scores_df).count("apply(") == 1
    rows = scores_df.collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    predictions_and_labels = [
        (row.predicted, true_labels[row.doc_id]) for row in held_out
    ]
    assert (
        np.mean([predicted for predicted, toxic in predictions_and_labels if toxic])
        > 0.85
    )
    assert (
        np.mean([toxic for predicted, toxic in predictions_and_labels if predicted])
        > 0.85
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    flipped_dir = write_corpus(tmp_path, documents=docs, labels=flipped_labels)

    assert_same_rows(
        queries.toxicity_scores(spark, flipped_dir),
        queries.toxicity_scores(spark, corpus_dir),
    )


@pytest.mark.parametrize(
    ("insult", "window_words"), [("grobnik", 1), ("wet lettuce", 2)]
)
def test_detects_insults_at_end_of_long_document(spark, insult, window_words):
    rng = random.Random(0)
    phrases = ["wet day", "some lettuce", "the", "garden", "walk"]

    def generate_text(n_phrases):
        return " ".join(rng.choices(phrases, k=n_phrases))

    texts = [
        f"{generate_text(40)} {insult * (n % 4 == 0)} {generate_text(n)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity_model(
        documents(spark, texts), labels, TrainingConfig(window_words=window_words)
    )
    docs_df = documents(
        spark,
        [
            generate_text(20_000) + f" {insult.upper()}!" * 20,
            generate_text(20_000),
            "",
            None,
        ],
    )

    predictions_df = score_toxicity(docs_df, model).select("doc_id", "predicted")

    assert_same_rows(predictions_df, [(0, 1), (1, 0), (2, 0), (3, 0)])
