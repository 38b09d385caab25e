import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import documents
from wicketlake.llm import queries
from wicketlake.llm.near_dedup import (
    JoinSettings,
    drop_near_duplicates,
    find_components,
    find_similar_pairs,
)
from wicketlake.llm.prefix_join import PrefixJoin
from wicketlake.llm.shingles import ShingleSets, _pack_block, find_shared_shingles

NO_HOT_SHINGLES = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def make_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_links(sets, threshold_pct=75):
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (left, right), overlap in overlaps.items():
        union = len(sets[left]) + len(sets[right]) - overlap
        if 100 * overlap >= threshold_pct * union:
            yield left, right, overlap, union


def reference_components(rows, width=5, threshold_pct=75):
    sets = [make_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right, *_ in reference_links(sets, threshold_pct):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    for (doc_id, _), shingles, component in zip(rows, sets, components):
        yield doc_id, len(shingles), min(
            {rows[n][0] for n in component} - {None}, default=None
        )


def generate_mutated_texts(count, vocab_size, seed):
    """Generate texts by editing a few words of earlier ones, so similar pairs form long chains."""
    rng = random.Random(seed)
    texts = [rng.choices(range(vocab_size), k=rng.randint(1, 70)) for _ in range(12)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        pos = rng.randint(0, len(words))
        inserted = rng.choices(range(vocab_size), k=rng.randint(0, 3))
        words[pos : pos + rng.randint(0, 3)] = inserted
        texts.append(words)
    return [" ".join(map(str, words)) for words in texts]


def test_components_match_all_pairs_reference(spark, corpus_dir, corpus):
    expected = list(reference_components(corpus))

    assert any(doc_id != component for doc_id, _, component in expected)
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("width", "percent", "vocabulary"), [(5, 75, 1000), (2, 80, 9)]
)
def test_clusters_transitive_matches_near_threshold(spark, width, percent, vocabulary):
    rows = list(enumerate(generate_mutated_texts(500, vocabulary, seed=width)))

    actual = find_components(documents(spark, rows), JoinSettings(width, percent))

    assert_same_rows(
        actual.drop("key", "is_first"), reference_components(rows, width, percent)
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = list(
        {
            make_shingles(text): text
            for text in generate_mutated_texts(300, 50, seed=0)
        }.values()
    )
    expected = list(reference_links([make_shingles(text) for text in texts]))

    assert any(4 * overlap == 3 * union for *_, overlap, union in expected)
    assert_same_rows(
        find_similar_pairs(documents(spark, texts + texts), JoinSettings(passes=3)),
        expected,
    )


def test_connects_large_clusters_without_comparing_all_pairs(spark, monkeypatch):
    rng, texts = random.Random(3), []
    for i in range(2400):
        words = [f"w{n}" for n in range(150)] + [
            f"family{i % 2}-{n}" for n in range(26)
        ]
        words[rng.randrange(len(words))] = f"edit{rng.randrange(12)}"
        texts.append(" ".join(words))
    pair_counts = []
    original_verify = PrefixJoin._verified
    monkeypatch.setattr(
        PrefixJoin,
        "_verified",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_verify(join, pairs),
    )

    deduped = drop_near_duplicates(
        documents(spark, [*texts, (0, texts[0]), (-1, None), (-2, " ")])
    )

    assert sorted(row.doc_id for row in deduped.collect()) == [-2, -1, 0, 1]
    assert sum(pair_counts) < 5 * len(texts)


def test_packed_size_is_nearly_independent_of_bucket_count():
    texts = [" ".join(f"w{i}-{pos}" for pos in range(200)) for i in range(1000)]
    sets = ShingleSets.of(pa.array(texts), 5)

    base_size, scaled_size = (
        _pack_block(sets, NO_HOT_SHINGLES, range(buckets)).nbytes
        for buckets in (8, 800)
    )

    assert scaled_size < 1.1 * base_size


def test_common_phrases_and_exact_duplicates_do_not_create_join_candidates(spark):
    texts = [" ".join(f"w{i}-{pos}" for pos in range(40)) for i in range(30)]
    texts = [f"{text} as they all say in the end" for text in texts]
    docs = documents(spark, [*texts, *texts, f"{texts[0]} again"]).repartition(5)

    shared = find_shared_shingles(
        docs, 5, 75, spark.sparkContext.broadcast(NO_HOT_SHINGLES), range(50)
    )

    assert [len(row.shingles) for row in shared.collect() if row.shingles] == [43, 43]


def test_word_hashes_use_every_byte_and_respect_document_boundaries():
    # Synthetic words that differ at one position, or only by a trailing NUL.
    words = [
        "a" * n + char + "a" * m for n in range(36) for m in range(36) for char in "é\0"
    ]
    texts = ["", *words, " \t\n\x0b\x0c\r", "\r".join(words).replace("a", "A"), ""]

    sets = ShingleSets.of(pa.array(texts), 1)

    assert list(np.diff(sets.offsets)) == [
        len(make_shingles(text, 1)) for text in texts
    ]
    assert len(set(sets.shingles)) == len(words)
    assert len(ShingleSets.of(pa.array(["", ""]), 5).shingles) == 0
