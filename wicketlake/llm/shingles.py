"""Convert texts to sets of hashed word shingles and find the shingles shared between sets.

A shingle is a 56-bit hash. A set's ID combines its size and a 96-bit digest, so identical sets are
deduplicated up front and IDs are deterministic across task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    first,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    substring,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.batches import (
    array_from_buffers,
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    map_text_batches,
    iter_slices,
    to_utf8_buffers,
)
from wicketlake.llm.corpus import document_key, text_or_empty

register_pickle_by_value(__name__)

HASH_BITS = 56
MAX_HOT_SHINGLES = 2**20

_MIN_HOT_COUNT = 1000
_MIN_COUNT_IN_SLICE = 4
_ID_BYTES = 16
_LOW_BITS_MASK = 2**22 - 1
_LONG_WORD_BYTES = 32
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Up to this value, a shingle's frequency class equals its exact count.
_LAST_EXACT_CLASS = 15

_SETS_PER_BLOCK = 2**16
_MEMBER_DTYPE = np.dtype([("id", f"V{_ID_BYTES}"), ("dealt", np.int32)])
_FRAGMENT_SCHEMA = "block binary, members binary, owners binary, shingles binary"


@dataclass(frozen=True)
class ShingleSets:
    shingles: np.ndarray
    """The sorted shingle hashes of each text, concatenated in text order."""
    offsets: np.ndarray
    ids: list[bytes]

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> "ShingleSets":
        word_hashes, word_offsets = _hash_words(pc.ascii_lower(texts))
        # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            hashes ^= padded[i : i + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 29
        hashes = (hashes >> (64 - HASH_BITS)).view(np.int64)

        n_words = np.diff(word_offsets)
        starts = word_offsets[:-1] + width * np.arange(len(texts))
        stops = starts + np.maximum(n_words - width + 1, n_words > 0)
        sets = [
            _sorted_unique(hashes[start:stop]) for start, stop in zip(starts, stops)
        ]
        ids = [
            len(shingles).to_bytes(4) + xxh3_128_digest(shingles)[4:]
            for shingles in sets
        ]
        return cls(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
            ids,
        )


def set_size() -> Column:
    """Extract the set's shingle count from ``set_id``."""
    return conv(F.hex(substring("set_id", 1, 4)), 16, 10).cast("long")


def assign_set_ids(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``key``, ``set_id`` and shingles that are ``common`` within its slice."""

    def summarize_sets(texts: pa.StringArray) -> pa.StructArray:
        sets = ShingleSets.of(texts, width)
        values, counts = np.unique(sets.shingles, return_counts=True)
        is_common = counts >= _MIN_COUNT_IN_SLICE
        mask = (
            _look_up_shingles(values[is_common], counts[is_common], sets.shingles) > 0
        )
        common = to_list_array(
            sets.shingles[mask], lengths_to_offsets(mask)[sets.offsets]
        )
        return pa.StructArray.from_arrays(
            [pa.array(sets.ids), common], ["set_id", "common"]
        )

    summary = map_text_batches(
        text_or_empty(), summarize_sets, "set_id binary, common array<bigint>"
    )
    return docs.select(document_key(), summary.alias("set")).select("key", "set.*")


def find_hot_shingles(sets_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles that are too frequent to count in one task, and their counts.

    Each accounts for at least ``1 / MAX_HOT_SHINGLES`` of the total, which bounds the result size.
    """
    total = sets_df.agg(F.sum(F.size("common"))).first()[0] or 0
    counts = (
        sets_df.select(explode("common").alias("shingle")).groupBy("shingle").count()
    )
    hot_df = counts.filter(
        col("count") >= max(_MIN_HOT_COUNT, total / MAX_HOT_SHINGLES)
    )
    table = hot_df.toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["count"].to_numpy()


def find_shared_shingles(
    docs: DataFrame,
    width: int,
    threshold_pct: int,
    hot_shingles: Broadcast,
    buckets: range,
) -> DataFrame:
    """Return each candidate ``set_id`` with the ``shingles`` it may share with another set.

    Shingles are hash-partitioned into ``buckets.stop`` buckets, packed as bytes and counted per
    bucket; only the buckets in the range are processed. Hot shingles are partitioned by set
    instead, since their counts are already known. The high bits of each returned hash store its
    frequency class, so an ascending sort puts the rarest shingles first.

    Sets are shuffled in blocks, and each shingle stores only its set's index in the block, so its
    shuffle cost is independent of the bucket count. Shared shingles are then regrouped by block,
    and sets with too many unshared shingles to reach ``threshold_pct`` overlap are pruned.
    """

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_PER_BLOCK):
                for texts in iter_slices(batch[0][start : start + _SETS_PER_BLOCK]):
                    yield _pack_block(
                        ShingleSets.of(texts, width), hot_shingles.value, buckets
                    )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        return _filter_shared_shingles(bucket, hot_shingles.value)

    def gather_candidates(block: pa.Table) -> pa.Table:
        return _gather_candidate_sets(block, threshold_pct)

    sets = (
        docs.select(make_valid_utf8(text_or_empty()))
        .mapInArrow(partition_shingles, f"bucket bigint, {_FRAGMENT_SCHEMA}")
        .groupBy("bucket")
        .applyInArrow(filter_bucket, _FRAGMENT_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            gather_candidates, "set_id binary, needed bigint, shingles array<bigint>"
        )
        .groupBy("set_id", "needed")
        .agg(first("shingles").alias("shingles"), F.count("*").alias("blocks"))
    )
    # A set is counted once per block containing it. Those duplicates don't count as sharing.
    self_count = least("blocks", lit(_LAST_EXACT_CLASS))
    shared = F.filter(
        "shingles", lambda shingle: shiftright(shingle, HASH_BITS) > self_count
    )
    shingles = when(col("blocks") > 1, shared).otherwise(col("shingles"))
    return (
        sets.withColumn("shingles", shingles)
        .filter("size(shingles) >= needed")
        .drop("needed")
    )


def _hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash ASCII-whitespace-delimited words in 8-byte chunks; return hashes and per-text offsets."""
    data, offsets = to_utf8_buffers(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word > is_continuation[:-1])
    lengths = np.flatnonzero(in_word > is_continuation[1:]) + 1 - starts

    padded = data.tobytes() + bytes(8)
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=1)

    def update_hash(
        state: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        state ^= uint64_windows[positions] & _PREFIX_MASKS.take(remaining, mode="clip")
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            state ^= state >> 33
            state *= np.uint64(factor)
        return state ^ (state >> 33)

    hashes = update_hash(
        lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), starts, lengths
    )
    pending = np.flatnonzero(lengths > 8)
    for consumed in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + consumed, lengths[pending] - consumed
        )
        pending = pending[lengths[pending] > consumed + 8]
    long_words = (
        padded[pos : pos + size] for pos, size in zip(starts[pending], lengths[pending])
    )
    hashes[pending] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    return hashes, np.searchsorted(starts, offsets)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _look_up_shingles(
    keys: np.ndarray, values: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    """Return each shingle's value, or 0. A low-bits prefilter skips the search for most misses."""
    prefilter = np.zeros(_LOW_BITS_MASK + 1, bool)
    prefilter[keys & _LOW_BITS_MASK] = True
    candidates = np.flatnonzero(prefilter[shingles & _LOW_BITS_MASK])
    result = np.zeros(len(shingles), values.dtype)
    result[candidates] = lookup_sorted(keys, values, shingles[candidates], 0)
    return result


def _pack_block(
    sets: ShingleSets, hot_shingles: tuple, buckets: range
) -> pa.RecordBatch:
    """Serialize a block as one fragment per non-empty bucket, plus one listing its ``members``."""
    block_id = xxh3_128_digest(b"".join(sets.ids))
    block_hash = int.from_bytes(block_id[:4])
    members = np.zeros(len(sets.ids), _MEMBER_DTYPE)
    members["id"] = np.frombuffer(b"".join(sets.ids), _MEMBER_DTYPE["id"])
    is_first_copy = np.zeros(len(members), bool)
    is_first_copy[np.unique(members["id"], return_index=True)[1]] = True

    set_idx = np.repeat(np.arange(len(members)), np.diff(sets.offsets))
    bucket_ids = sets.shingles % buckets.stop
    selected = np.flatnonzero(
        (bucket_ids % buckets.step == buckets.start) & is_first_copy[set_idx]
    )
    shingles = sets.shingles[selected]
    set_idx = set_idx[selected]
    bucket_ids = bucket_ids[selected]
    members["dealt"] = np.bincount(set_idx, minlength=len(members))
    is_hot = _look_up_shingles(*hot_shingles, shingles) > 0
    bucket_ids[is_hot] = (
        buckets.start + (block_hash + set_idx[is_hot]) % len(buckets) * buckets.step
    )

    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(buckets.stop)), kind="stable"
    )
    sizes = np.bincount(bucket_ids)
    used_buckets = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(np.append(sizes[used_buckets], 0))
    return pa.record_batch(
        {
            "bucket": np.append(used_buckets, buckets[block_hash % len(buckets)]),
            "block": pa.repeat(block_id, len(used_buckets) + 1),
            "members": pa.array(
                [None] * len(used_buckets) + [members.tobytes()], pa.binary()
            ),
            "owners": _to_binary_array(set_idx[order].astype(np.uint16), offsets),
            "shingles": _to_binary_array(shingles[order], offsets),
        }
    )


def _filter_shared_shingles(bucket: pa.Table, hot_shingles: tuple) -> pa.Table:
    """Keep a bucket's shared shingles, tagged by frequency class. Duplicate blocks count once."""
    fragment_keys = list(
        zip(bucket["block"].to_pylist(), bucket["members"].is_valid().to_pylist())
    )
    index_by_key = {key: i for i, key in enumerate(fragment_keys)}
    if len(index_by_key) < len(fragment_keys):
        bucket = bucket.take(list(index_by_key.values()))
    shingles = _from_binary_array(bucket["shingles"], np.int64)

    ordered = np.sort(shingles)
    values, repeats = np.unique(
        ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
    )
    values, first_idx = np.unique(
        np.concatenate([hot_shingles[0], values]), return_index=True
    )
    counts = np.concatenate([hot_shingles[1], repeats + 1])[first_idx]
    classes = np.minimum(counts, 4 * np.log2(counts)).clip(max=127).astype(np.int8)

    frequency = _look_up_shingles(values, classes, shingles)
    shared = np.flatnonzero(frequency)
    ranked = shingles[shared] | (frequency[shared].astype(np.int64) << HASH_BITS)
    offsets = (
        lengths_to_offsets(pc.binary_length(bucket["shingles"]).to_numpy())
        // shingles.itemsize
    )
    offsets = np.searchsorted(shared, offsets)
    return pa.table(
        {
            "block": bucket["block"].cast(pa.binary()),
            "members": bucket["members"].cast(pa.binary()),
            "owners": _to_binary_array(
                _from_binary_array(bucket["owners"], np.uint16)[shared], offsets
            ),
            "shingles": _to_binary_array(ranked, offsets),
        }
    )


def _gather_candidate_sets(block: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the block's sets that have the shared shingles ``needed`` to reach the threshold."""
    members = _from_binary_array(block["members"].drop_null(), _MEMBER_DTYPE)
    if not len(members):
        raise RuntimeError(
            "A repeated task got its documents in another order; store them first"
        )
    set_idx = _from_binary_array(block["owners"], np.uint16)
    shared_counts = np.bincount(set_idx, minlength=len(members))
    ids = members["id"].copy()
    sizes = ids.view(">u4")[:: _ID_BYTES // 4].astype(np.int64)
    min_shared = np.maximum(members["dealt"] - (100 - threshold_pct) * sizes // 100, 1)
    is_candidate = shared_counts >= min_shared

    selected = np.flatnonzero(is_candidate[set_idx])
    shingles = _from_binary_array(block["shingles"], np.int64)[
        selected[np.argsort(set_idx[selected], kind="stable")]
    ]
    return pa.table(
        {
            "set_id": _to_binary_array(
                ids[is_candidate], np.arange(is_candidate.sum() + 1)
            ),
            "needed": min_shared[is_candidate],
            "shingles": to_list_array(
                shingles, lengths_to_offsets(shared_counts[is_candidate])
            ),
        }
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return array_from_buffers(values, values.itemsize * offsets, pa.binary())


def _from_binary_array(
    fragments: pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    return np.frombuffer(b"".join(fragments.to_pylist()), dtype)
