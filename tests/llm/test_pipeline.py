import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.samples import write_corpus
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_near_dedup import reference_components
from wicketlake.llm import queries
from wicketlake.storage.scratch import materialize

CONFLICTING_COLUMNS = """
    key salt row digest score spans window words hash size count position positions line set_id
    n_lines n_words n_tokens toxic item_id held_out lang_pred decoded kept root place a.b
""".split()
AUDIT_QUERIES = [
    queries.personal_data,
    queries.near_duplicates,
    queries.token_lengths,
    queries.exact_copies,
    queries.bpe_round_trip,
    queries.secrets,
    queries.languages,
    queries.repeated_lines,
    queries.toxicity_scores,
    queries.benchmark_overlap,
]


def with_conflicting_columns(docs_df):
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    input_dtypes, stage_rows = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        stage_rows[name] = [
            tuple(row) for row in docs_df.select("doc_id", "text").collect()
        ]

    assert all(any(map(str.isalpha, text)) for _, text in stage_rows["language_id"])
    assert sum(doc_id in range(1000) for doc_id, _ in stage_rows["language_id"]) > 990
    line_deduped = [
        (row[0], row[-1]) for row in reference_line_dedup(stage_rows["language_id"])
    ]
    assert_same_rows(stage_rows["line_dedup"], line_deduped)
    near_deduped = {
        row
        for row, ref in zip(line_deduped, reference_components(line_deduped))
        if row[0] == ref[2]
    }
    assert_same_rows(stage_rows["near_duplicates"], near_deduped)
    benchmark = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict().values()
    decontaminated = [
        row
        for row, ref in zip(
            near_deduped, reference_overlaps(near_deduped, zip(*benchmark))
        )
        if not ref[2]
    ]
    assert len(decontaminated) < len(near_deduped) < len(line_deduped)
    assert_same_rows(stage_rows["decontamination"], decontaminated)
    assert_same_rows(stage_rows["bpe"], decontaminated)
    assert docs_df.filter(
        "4 * n_tokens != length(token_bytes) OR key != 'mine'"
    ).isEmpty()


@pytest.mark.parametrize("job", [*AUDIT_QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", AUDIT_QUERIES)
def test_preserves_row_count_with_nulls_and_conflicting_columns(spark, tmp_path, job):
    data_dir = write_corpus(
        tmp_path, documents=[{}, {"text": "a"}], benchmark=[{}], labels=[{}]
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    pq.write_table(docs_df.toArrow(), f"{data_dir}/documents.parquet")

    rows = job(spark, data_dir).collect()

    assert len(rows) == 2 and "mine" not in [*rows[0], *rows[1]]
