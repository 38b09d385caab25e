"""Pre-tokenize texts into words, the units within which byte-level BPE merges apply."""

import json
import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.batches import (
    concat_lists,
    array_from_buffers,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)

register_pickle_by_value(__name__)

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]

BYTE_SYMBOLS = "".join(
    chr(b if b in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(256)
)
"""The character that represents each byte in a byte-level vocabulary."""

_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_CHUNK_PATTERN = f"^ ?[{_LATIN_LETTERS}]+$"
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class Words:
    spellings: pa.BinaryArray
    added_ids: np.ndarray
    """The added token id for each one-byte placeholder in ``spellings``; -1 for regular words."""
    of_texts: pa.ListArray
    """Each text's words, as indices into ``spellings``."""


class WordSplitter:
    """Applies a vocabulary's added tokens, normalizer and pre-tokenizer.

    These rules must split before a space that precedes a non-whitespace character, and between a
    letter and punctuation. Vectorized operations split texts into chunks at those boundaries. A
    chunk of Latin letters is one word; the full rules run only once per remaining distinct chunk.
    """

    def __init__(self, definition: dict):
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules = tokenizers.Tokenizer.from_str(
            json.dumps(definition | empty_model)
        )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option] for token in definition["added_tokens"] for option in options
        ):
            raise ValueError("Added tokens must be matched as plain text")
        if '"ByteLevel"' not in json.dumps(definition["pre_tokenizer"]):
            raise ValueError("The vocabulary must be byte-level")
        for self._lowers, self._drops_spaces in product([False, True], repeat=2):
            if self._agrees_with_rules():
                return
        raise ValueError(
            "The vocabulary must split at spaces and marks, and keep Latin letters"
        )

    def split(self, texts: pa.StringArray) -> Words:
        chunks, text_offsets = _split_into_chunks(texts)
        is_plain = np.asarray(
            pc.match_substring_regex(chunks.dictionary, _PLAIN_CHUNK_PATTERN)
        )
        plain = chunks.dictionary.filter(is_plain)
        plain = pc.utf8_lower(plain) if self._lowers else plain
        plain = pc.ascii_ltrim(plain, " ") if self._drops_spaces else plain
        fallback_splits = list(
            map(self._by_rules, chunks.dictionary.filter(~is_plain).to_pylist())
        )
        words = [word for chunk_words in fallback_splits for word in chunk_words]

        word_bytes = [
            plain.cast(pa.binary()),
            pa.array([word for word, _ in words], pa.binary()),
        ]
        added_ids = np.append(
            np.full(len(plain), -1), np.array([id_ for _, id_ in words], int)
        )
        counts = np.append(
            np.ones(len(plain), int), np.array(list(map(len, fallback_splits)), int)
        )
        ids_by_chunk = to_list_array(
            np.arange(len(added_ids), dtype=np.int32), lengths_to_offsets(counts)
        )
        positions = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        ids_by_text = concat_lists(
            ids_by_chunk.take(positions[chunks.indices.to_numpy()]), text_offsets
        )
        return Words(pa.concat_arrays(word_bytes), added_ids, ids_by_text)

    def _by_rules(self, text: str) -> list[tuple[bytes, int]]:
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append((b"?", self._added[part]))
                continue
            if self._rules.normalizer is not None:
                part = self._rules.normalizer.normalize_str(part)
            pieces = self._rules.pre_tokenizer.pre_tokenize_str(part)
            words += [(symbols_to_bytes(piece), -1) for piece, _ in pieces]
        return words

    def _agrees_with_rules(self) -> bool:
        cases = (f"Ab{punct}{punct}c" for punct in _PUNCTUATION)
        probe = " ".join(
            [_LATIN_LETTERS, _LATIN_LETTERS, *cases, "12 \n ?'s", *self._added, "a"]
        )
        words = self.split(pa.array([probe]))
        actual_words = words.spellings.take(words.of_texts.values).to_pylist()
        return actual_words == [word for word, _ in self._by_rules(probe)]


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts and each text's offsets into them."""
    data, offsets = to_utf8_buffers(texts)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~_MAY_BE_WHITESPACE[data[space_positions + 1]]]] = True
    is_boundary[punct_positions[_IS_ASCII_LETTER[data[punct_positions - 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_buffers(
        data, boundaries, pa.string()
    ).dictionary_encode(), boundaries.searchsorted(offsets)
