from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import digest, documents, get_executed_plan
from wicketlake.llm import queries
from wicketlake.llm.exact_dedup import DigestIndex, find_exact_duplicates


def test_exact_duplicates_match_reference(spark, corpus_dir, corpus):
    ids_by_text = defaultdict(list)
    for doc_id, text in corpus:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (row_id, ids[0], len(ids), n == 0, digest(text))
            for n, row_id in enumerate(ids)
        ]

    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)


def test_keeps_one_row_per_text_with_tied_or_null_ids(spark):
    docs = documents(spark, [(None, "a"), (None, "a"), (1, "A"), (1, "A"), (2, "a ")])

    assert_same_rows(
        find_exact_duplicates(docs).drop("digest"),
        [
            (None, None, 2, True),
            (None, None, 2, False),
            (1, 1, 2, True),
            (1, 1, 2, False),
            (2, 2, 1, True),
        ],
    )


def test_reopened_index_accepts_only_new_texts(spark, tmp_path):
    first_batch = documents(spark, [(1, "old"), (2, "old"), (3, None)])
    second_batch = documents(spark, [(4, "old"), (5, "new"), (5, "new"), (6, "")])

    new_docs = DigestIndex(spark, str(tmp_path), buckets=3).admit(first_batch)
    assert_same_rows(new_docs, [(2, "old"), (3, None)])
    for _ in range(2):
        index = DigestIndex(spark, str(tmp_path), buckets=5)
        assert_same_rows(index.admit(second_batch), [(5, "new")])
        assert index.entries().count() == 3
    with pytest.raises(ValueError, match="already holds"):
        find_exact_duplicates(second_batch, index_root=str(tmp_path))


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path):
    docs = documents(spark, [f"text {n}" for n in range(200)])
    digests = (
        find_exact_duplicates(docs, index_root=str(tmp_path))
        .select("doc_id", "digest")
        .toArrow()
    )

    for file in tmp_path.glob("digests/*.parquet"):
        stored_digests = pq.read_table(file)["digest"].to_pylist()
        assert stored_digests == sorted(stored_digests)
    plan = get_executed_plan(
        DigestIndex(spark, str(tmp_path)).unseen(spark.createDataFrame(digests))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("LeftAnti") < plan.index("Exchange") < plan.index("partial_max")


@pytest.mark.parametrize(("buckets", "files"), [(None, 2), (5, 5)])
def test_compaction_writes_one_file_per_bucket_and_keeps_entries(
    spark, tmp_path, buckets, files
):
    rows = [(n, f"text {n}") for n in range(101)]
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for batch in (rows[:50], rows[50:100]):
        index.admit(documents(spark, batch))

    compacted_index = index.compacted(str(tmp_path / "compact"), buckets)

    assert len(list(tmp_path.glob("compact/digests/*.parquet"))) == files
    assert_same_rows(compacted_index.entries(), index.entries())
    next_batch = documents(spark, [(doc_id + 1000, text) for doc_id, text in rows])
    assert_same_rows(compacted_index.admit(next_batch), [(1100, "text 100")])
    with pytest.raises(ValueError, match="already holds"):
        index.compacted(str(tmp_path / "grown"))
