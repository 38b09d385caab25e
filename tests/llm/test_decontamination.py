import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, lit

from tests.comparing import assert_same_rows
from tests.llm.samples import digest, documents, get_executed_plan
from wicketlake.llm import decontamination, queries

QUESTION = "Which river runs through the old town of Varrow in early spring?"


def tokenize_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlaps(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids.update(map(str, ids - {None}))
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_ids)


def make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_overlaps_match_reference(spark, corpus_dir, corpus):
    items = zip(*pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict().values())
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            digest(",".join(ids)),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in reference_overlaps(corpus, items)
    ]

    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_handles_short_duplicate_and_empty_items(spark, configure, max_broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (2, "Old town"),
        (3, "..."),
        (4, None),
    ]
    items += [(None, "Élan"), (5, "x1")]
    rows = [
        (1, f"So: {QUESTION.upper()} Yes"),
        (2, "old_town old\ntown"),
        (2, "élan"),
        (3, None),
    ]
    rows += [(None, "Élan vital"), (4, QUESTION[12:]), (5, "X1"), (5, "X1"), (6, "old")]
    docs = documents(spark, rows)

    overlaps = decontamination.find_overlaps(
        docs, make_benchmark(spark, items), max_broadcast_bytes=max_broadcast_bytes
    )

    report = decontamination.overlap_report(docs, overlaps).collect()
    assert sorted(map(str, map(tuple, report))) == sorted(
        map(str, reference_overlaps(rows, items))
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(spark, [f" - Quiz: {QUESTION} No idea.", "A clean text.", None])
    overlaps = decontamination.find_overlaps(docs, make_benchmark(spark, [QUESTION]))
    clean = [(1, "A clean text."), (2, None)]

    assert_same_rows(decontamination.drop_contaminated(docs, overlaps), clean)
    assert_same_rows(
        decontamination.remove_overlapping_words(docs, overlaps),
        [(0, " - Quiz: No idea."), *clean],
    )


def test_ignores_hash_collisions_and_shuffles_only_matches(spark):
    windows = decontamination.benchmark_windows(make_benchmark(spark, [QUESTION]), 10)
    colliding = spark.createDataFrame(
        windows.withColumn("phrase", lit("other words")).toArrow()
    )

    hits = decontamination.match_windows(
        documents(spark, [QUESTION]), broadcast(colliding), [10]
    )

    assert "BroadcastHashJoin" in get_executed_plan(hits)
    assert get_executed_plan(hits).count("Exchange hashpartitioning") == 1
    assert hits.isEmpty()


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    words = [f"w{n}" for n in range(20_000)]
    windows = decontamination.benchmark_windows(
        make_benchmark(spark, [" ".join(words[:1009])]), 10
    )

    candidates = decontamination.prefilter_windows(
        documents(spark, [" ".join(words)]), windows, [10]
    )

    plan = get_executed_plan(candidates)
    assert plan.index("BroadcastExchange") < plan.index("Exchange hashpartitioning")
    starts = {row.start for row in candidates.collect()}
    assert starts >= set(range(1000)) and len(starts) < 1010


def test_overlaps_are_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, corpus_dir
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")

    def collect_overlaps(**options):
        return sorted(
            map(
                str, decontamination.find_overlaps(docs, benchmark, **options).collect()
            )
        )

    assert collect_overlaps(max_broadcast_bytes=0) == collect_overlaps() != []
