"""Byte-pair encoding and decoding with a vocabulary in the ``tokenizers`` JSON format.

Each task splits a slice of texts into words and encodes each distinct word once. The symbols of
all those words are stored in one flat array. Each iteration merges the lowest-ranked pair in every
word, looking up ranks by binary search in the sorted keys of the merge table. Only normalization
and pre-tokenization are delegated to the rules in the vocabulary file. No shuffle is required.
"""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.batches import (
    concat_lists,
    array_from_buffers,
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    map_text_batches,
    to_utf8_buffers,
)
from wicketlake.llm.corpus import text_or_empty, with_struct_fields
from wicketlake.llm.word_splitting import (
    BYTE_SYMBOLS,
    Words,
    WordSplitter,
    symbols_to_bytes,
)

register_pickle_by_value(__name__)

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class Tokenizer:
    """A BPE tokenizer that matches ``tokenizers`` when no special tokens are added or skipped.

    Truncation and padding are ignored. Raises ``ValueError`` for unsupported vocabularies.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(f"{path} is not a plain BPE vocabulary")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} has an unsupported decoder: {decoder}")

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._splitter = WordSplitter(config)
        self._byte_ids = np.array(
            [vocabulary[symbol] for symbol in BYTE_SYMBOLS], np.int32
        )
        self._last_ids = np.array(
            [vocabulary[s + suffix] for s in BYTE_SYMBOLS], np.int32
        )
        self._merges = _MergeTable(model["merges"], vocabulary)

        tokens = {token_id: token for token, token_id in vocabulary.items()}
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        to_bytes = _token_bytes if decoder else str.encode
        token_bytes = [
            to_bytes(tokens[i]) if i in tokens else None for i in range(max(tokens) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words = self._splitter.split(texts)
        ids = self._encode_words(words).take(words.of_texts.values)
        return concat_lists(ids, words.of_texts.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token ids to text, skipping null and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: Words) -> pa.ListArray:
        data, offsets = to_utf8_buffers(words.spellings)
        symbols = self._byte_ids[data]
        last = offsets[1:] - 1
        symbols[last] = np.where(
            words.added_ids < 0, self._last_ids[data[last]], words.added_ids
        )
        return self._merges.apply(symbols, np.diff(offsets))


class _MergeTable:
    def __init__(self, merges: list, vocabulary: dict[str, int]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        table = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(table, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(pairs), dtype=np.int32)
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self._merged] = ranks
        # Merging all occurrences of a pair at once is only safe if it enables no lower-rank merge.
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError("A merge uses a token that a later merge makes")
        keys = _pair_keys(left, right)
        self._ranks = ranks[np.argsort(keys)]
        self._keys = keys[self._ranks]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply all merges to words of the given ``lengths``. Fully merged words exit the loop."""
        word_ids = np.arange(len(lengths), dtype=np.int32)
        n_words = len(lengths)
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[lengths_to_offsets(lengths)[1:] - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_idx = np.flatnonzero(~is_word_end)
        done_word_ids = [word_ids[:0]]
        done_symbols = [symbols[:0]]
        while len(word_ids):
            keys = _pair_keys(symbols[stale_idx], symbols[stale_idx + 1])
            ranks[stale_idx] = lookup_sorted(self._keys, self._ranks, keys, _NO_MERGE)
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            is_done = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            done_word_ids.append(np.repeat(word_ids[is_done], lengths[is_done]))
            done_symbols.append(symbols[~keep_mask])

            pair_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[pair_idx + 1] = self._merged[ranks[pair_idx]]
            keep_mask[pair_idx] = False
            changed = np.zeros(len(symbols), bool)
            changed[pair_idx + 1] = changed[pair_idx - 1] = True

            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_word_end = is_word_end[keep_idx]
            stale_idx = np.flatnonzero(changed[keep_idx] & ~is_word_end)
            word_ids = word_ids[~is_done]
            lengths = np.diff(np.flatnonzero(is_word_end), prepend=-1)

        flat_word_ids = np.concatenate(done_word_ids)
        ids = np.concatenate(done_symbols)[np.argsort(flat_word_ids, kind="stable")]
        return to_list_array(
            ids, lengths_to_offsets(np.bincount(flat_word_ids, minlength=n_words))
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, which is empty for a null or empty text."""
    return docs.withColumn(
        "token_ids", _encode_texts(docs, tokenizer, lambda _, ids: ids, "array<int>")
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens``, which is 0 for a null or empty text."""
    lengths = _encode_texts(docs, tokenizer, lambda _, ids: ids.value_lengths(), "int")
    return docs.withColumn("n_tokens", lengths.cast("long"))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is empty for null ``token_ids``."""
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast.value.decode, batches)

    return df.withColumn("decoded", arrow_udf(decode_batches, "string")("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, treating null text as empty.

    Adds ``n_tokens``, ``decoded``, and ``token_bytes``: the ids as little-endian unsigned 32-bit
    integers, the format that training jobs read.
    """

    def pack_and_decode(tokenizer: Tokenizer, ids: pa.ListArray) -> pa.StructArray:
        packed = ids.values.to_numpy().astype("<u4")
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "token_bytes": array_from_buffers(
                packed, 4 * ids.offsets.to_numpy(), pa.binary()
            ),
            "decoded": tokenizer.decode(ids),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    schema = "n_tokens bigint, token_bytes binary, decoded string"
    return with_struct_fields(
        docs, _encode_texts(docs, tokenizer, pack_and_decode, schema)
    )


def _encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    postprocess: Callable[[Tokenizer, pa.ListArray], pa.Array],
    result_type: str,
) -> Column:
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_text_batches(
        text_or_empty(),
        lambda texts: postprocess(broadcast.value, broadcast.value.encode(texts)),
        result_type,
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaa``), from the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) & 1 == 0]


def _token_bytes(token: str) -> bytes:
    return token.encode() if token.strip(BYTE_SYMBOLS) else symbols_to_bytes(token)
