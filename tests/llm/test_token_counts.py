from collections import Counter

import tokenizers

from tests.comparing import assert_same_rows
from wicketlake.llm import queries
from wicketlake.llm.token_counts import quantiles, truncated_totals, with_suffix_sums


def truncation_stats(limit, lengths):
    retained_tokens = sum(min(length, limit) for length in lengths)
    return (
        sum(length > limit for length in lengths),
        retained_tokens,
        sum(lengths) - retained_tokens,
    )


def test_token_length_histogram_matches_reference(
    spark, corpus_dir, corpus, tokenizer_dir
):
    tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / queries.VOCABULARY_FILE)
    )
    lengths = list(map(len, tokenizer.encode_batch([text or "" for _, text in corpus])))
    distinct_lengths = sorted(set(lengths))
    expected = [
        (
            length,
            lengths.count(length),
            *truncation_stats(length, lengths),
            sum(other <= length for other in lengths) / len(lengths),
            next_length,
            len(lengths),
            sum(lengths),
        )
        for length, next_length in zip(distinct_lengths, [*distinct_lengths[1:], None])
    ]

    assert_same_rows(queries.token_lengths(spark, corpus_dir), expected)


def test_computes_quantiles_and_truncated_totals_from_histogram(spark):
    lengths = [3, 3, 3, 10, 63, 64, 64, 500, 500, 9000]
    counts_df = spark.createDataFrame(
        list(Counter(lengths).items()), "n_tokens long, n_docs long"
    )
    histogram_df = with_suffix_sums(counts_df)
    limits = [0, 2, 3, 4, 64, 499, 9000, 10**6]

    assert_same_rows(
        quantiles(histogram_df, [0, 0.3, 0.31, 0.7, 1]),
        [(0, 3), (0.3, 3), (0.31, 10), (0.7, 64), (1, 9000)],
    )
    assert_same_rows(
        truncated_totals(histogram_df, limits),
        [(limit, *truncation_stats(limit, lengths)) for limit in limits],
    )
