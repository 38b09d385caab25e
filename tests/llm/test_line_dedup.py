from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import digest, documents, get_executed_plan
from wicketlake.llm import queries
from wicketlake.llm.line_dedup import LineIndex, remove_repeated_lines

BANNER = "Subscribe to our newsletter"


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_line_dedup_matches_reference(spark, corpus_dir, corpus):
    expected = [
        (*counts, digest(text)) for *counts, text in reference_line_dedup(corpus)
    ]

    assert sum(row[2] for row in expected) > 100
    assert_same_rows(queries.repeated_lines(spark, corpus_dir), expected)


def test_document_with_largest_id_keeps_all_occurrences_of_repeated_line(spark):
    short = "é" * 19
    accented = "Été comme hiver, toujours là"
    docs = documents(
        spark,
        [
            (1, f"{BANNER}\n{short}\n{accented}"),
            (2, f"\t{BANNER.upper()} \r\n{short}\n{accented}\n"),
            (3, f"{BANNER}\n{short}\n{accented.lower()}\n{BANNER}"),
            (0, BANNER),
            (4, None),
        ],
    )

    assert_same_rows(
        remove_repeated_lines(docs),
        [
            (1, f"{short}\n{accented}", 3, 1),
            (2, f"{short}\n{accented}\n", 4, 1),
            (3, f"{BANNER}\n{short}\n{accented.lower()}\n{BANNER}", 4, 0),
            (0, "", 1, 1),
            (4, None, 1, 0),
        ],
    )


def test_index_compacts_batches_and_is_order_independent(spark, tmp_path):
    rows = [
        (n, f"{BANNER}\nshared by a few: {n % 9:09}\nonly here: {n:019}")
        for n in range(21)
    ]
    assert LineIndex(spark, str(tmp_path), runs_per_level=2).repeated().isEmpty()

    for batch_id, start in enumerate([6, 0, 18, 3, 12, 15, 9]):
        batch = documents(spark, rows[start : start + 3])
        for _ in range(2):
            LineIndex(spark, str(tmp_path)).add(batch, batch_id)
    index = LineIndex(spark, str(tmp_path))

    assert [len(level) for level in index.levels()] == [1, 1, 1]
    cleaned = index.clean(documents(spark, rows)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )
    assert_same_rows(cleaned, reference_line_dedup(rows))
    with pytest.raises(ValueError, match="Batch 7"):
        index.add(batch, 9)

    pending_lines = index.unsettled(index.lines(documents(spark, [(-1, BANNER)])))
    plan = get_executed_plan(pending_lines)
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 3
    assert plan.count("Exchange") == 2
    assert pending_lines.isEmpty()
