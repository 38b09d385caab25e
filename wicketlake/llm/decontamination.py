"""Detect and remove benchmark contamination in training documents.

The benchmark items' word n-grams (windows) are hashed and broadcast. Every document window is
looked up by hash during the scan, then compared word for word to rule out hash collisions. Only
hits are shuffled. If the benchmark is too large to broadcast, a Bloom filter of bounded size is
broadcast instead, and the windows that pass it are shuffled. Only the DataFrame API is used.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item
shorter than a window forms a single window; an item with no words matches nothing. Rows that share
an ``item_id`` are treated as one item. An item with a null id flags words but is not listed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from wicketlake.llm.corpus import (
    document_key,
    text_or_empty,
    with_findings,
    anti_join_findings,
)
from wicketlake.llm.expressions import lower_ascii, drop_positions
from wicketlake.llm.salting import add_salt, salted_join, collect_salts
from wicketlake.storage.scratch import materialize, working_copy

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 * 2**20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ROW_OVERHEAD_BYTES = 100
# With this many 64-bit blocks, the false positive rate is about 2% at ten million windows.
_BLOOM_FILTER_BLOCKS = 2**21


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize one row per document that overlaps a benchmark item (``item_id``, ``text``).

    Each row has the document's ``key``, the 0-based positions of its ``hit_words``, and the
    ``item_ids`` as sorted strings. If the benchmark windows exceed ``max_broadcast_bytes``, a Bloom
    filter and a salted shuffle join replace the broadcast join, with the same result.
    """
    with working_copy(benchmark_windows(benchmark, window_words)) as windows:
        row_bytes = (
            octet_length(concat_ws(",", "phrase", "item_ids")) + _ROW_OVERHEAD_BYTES
        )
        estimated_bytes, widths = windows.agg(
            F.sum(row_bytes + 16 * size("item_ids")), collect_set("width")
        ).first()
        widths = sorted(widths) or [window_words]
        if (estimated_bytes or 0) <= max_broadcast_bytes:
            return materialize(
                match_windows(docs, broadcast(windows), widths), "overlaps"
            )
        with working_copy(
            add_salt(prefilter_windows(docs, windows, widths), "key", "start")
        ) as candidates:
            lookup = (
                candidates.groupBy("hash")
                .agg(collect_salts())
                .join(windows.drop("width"), "hash")
            )
            return materialize(
                _verified(salted_join(candidates, lookup, "hash")), "overlaps"
            )


def overlap_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row.

    Both arrays are empty for uncontaminated documents.
    """
    counts = docs.select(
        document_key(),
        size(_extract_words(text_or_empty())).cast("long").alias("n_words"),
    )
    return counts.join(overlaps, "key", "left").select(
        "key.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the documents that have no benchmark overlap."""
    return anti_join_findings(docs, overlaps)


def remove_overlapping_words(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``."""

    def remove_hits(overlap: Column) -> dict[str, Column]:
        prefix = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
        segments = regexp_extract_all(
            "text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
        )
        cleaned_text = concat_ws(
            "", prefix, drop_positions(segments, overlap["hit_words"])
        )
        return {"text": when(overlap.isNotNull(), cleaned_text).otherwise(col("text"))}

    return with_findings(docs, overlaps, remove_hits)


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``hash``, ``width``, ``phrase`` and ``item_ids`` of each distinct window."""
    items = benchmark.select(
        "item_id", _extract_words(lower_ascii(text_or_empty())).alias("words")
    )
    items = items.withColumn("width", least(size("words"), lit(window_words)))
    return (
        _explode_windows(items.filter(col("width") > 0))
        .groupBy("hash", "width", array_join("window", " ").alias("phrase"))
        .agg(collect_set(col("item_id").cast("string")).alias("item_ids"))
    )


def match_windows(docs: DataFrame, lookup: DataFrame, widths: list[int]) -> DataFrame:
    """Match document windows of the given ``widths`` against the windows in ``lookup``."""
    return _verified(_document_windows(docs, widths).join(lookup.drop("width"), "hash"))


def prefilter_windows(
    docs: DataFrame, lookup: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``lookup``.

    The result may include false positives. The filter is broadcast to avoid shuffling documents.
    """
    block = pmod("hash", lit(_BLOOM_FILTER_BLOCKS))
    bitmask = expr(
        " | ".join(f"(1L << int((hash >> {shift}) & 63))" for shift in (40, 46, 52))
    )
    bloom_filter = lookup.groupBy(block.alias("block")).agg(
        bit_or(bitmask).alias("taken")
    )
    might_match = (block == col("block")) & (
        col("taken").bitwiseAND(bitmask) == bitmask
    )
    return _document_windows(docs, widths).join(
        broadcast(bloom_filter), might_match, "left_semi"
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    texts = docs.select(
        document_key(), _extract_words(lower_ascii(text_or_empty())).alias("words")
    )
    return _explode_windows(texts.withColumn("width", explode(lit(widths))))


def _verified(hits: DataFrame) -> DataFrame:
    """Discard hash collisions and aggregate the remaining hits per document.

    Phrases are compared after the join: using them as a join key would build one for every window.
    """
    is_match = array_join("window", " ") == col("phrase")
    word_positions = sequence("start", col("start") + col("width") - 1)
    return (
        hits.groupBy("key")
        .agg(
            _collect_array_union(when(is_match, word_positions)).alias("hit_words"),
            _collect_array_union(when(is_match, col("item_ids"))).alias("item_ids"),
        )
        .filter(size("hit_words") > 0)
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into sliding windows of ``width``: ``start``, ``window`` and ``hash``."""
    max_start = size("words") - col("width")
    return (
        df.withColumn(
            "start", explode(when(max_start >= 0, sequence(lit(0), max_start)))
        )
        .withColumn("window", F.slice("words", col("start") + 1, col("width")))
        .withColumn("hash", xxhash64("window"))
        .drop("words")
    )


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
