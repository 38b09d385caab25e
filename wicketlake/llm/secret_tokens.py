"""Vectorized tokenization and feature extraction for the secret scan, over batches of texts.

A token is a run of letters, digits and non-ASCII bytes, and each line is one sequence. A key such
as ``ab_3f-x9`` therefore splits into several tokens, which together form a compound.
"""

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

import numpy as np
import pyarrow as pa

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.batches import lookup_sorted, lengths_to_offsets, to_utf8_buffers

register_pickle_by_value(__name__)

# The model's vocabulary, matched on the first eight letters. Each word's weights are learned.
CUE_WORDS = """
    password passwd pwd pass passphrase secret token key apikey api auth bearer basic credential
    private access ghp glpat xoxb sk live hf npm id uuid commit checksum version http https www com
    is the
""".split()

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_WIDE = 8
_NOT_HEX = 16
_SPACE, _ASSIGNS, _QUOTE, _JOINS, _DOT, _AT, _NEWLINE, _OTHER = (
    1 << bit for bit in range(8)
)
_PADDING_BYTES = 8

_FLAGS = np.full(256, _OTHER, np.uint8)
_FLAGS[128:] = _WIDE
for _characters, _flag in {
    ascii_lowercase: _LOWER,
    ascii_uppercase: _UPPER,
    digits: _DIGIT,
    " \t\r": _SPACE,
    "=:": _ASSIGNS,
    "\"'`": _QUOTE,
    "_-+/": _JOINS,
    ".": _DOT,
    "@": _AT,
    "\n": _NEWLINE,
}.items():
    _FLAGS[list(_characters.encode())] = _flag
_FLAGS[[ord(letter) for letter in ascii_letters if letter not in hexdigits]] |= _NOT_HEX
_IS_TOKEN_BYTE = np.isin(
    np.arange(256), [*(ascii_letters + digits).encode(), *range(128, 256)]
)

_CUE_KEYS = np.unique(np.array([word[:8] for word in CUE_WORDS], "S8").view("<u8"))
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LENGTH_CLASS = np.digitize(np.arange(41), [3, 6, 8, 12, 16, 24, 40]).astype(np.int16)
_SWITCH_CLASS = np.digitize(np.arange(17), [1, 2, 3, 5, 7, 9, 11]).astype(np.int16)

NUM_TEMPLATES = 13
VALUES_PER_TEMPLATE = 256


@dataclass(frozen=True)
class Tokens:
    owners: np.ndarray
    """Index of the text that contains each token."""
    starts: np.ndarray
    """Byte offset of each token within its text."""
    ends: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Tokens":
        data, offsets = to_utf8_buffers(texts)
        data = np.insert(data, np.repeat(offsets, _PADDING_BYTES), ord("\n"))
        offsets = offsets + _PADDING_BYTES * np.arange(1, len(offsets) + 1)
        flags = _FLAGS[data]
        in_token = _IS_TOKEN_BYTE[data]

        # Separator runs and tokens alternate, starting and ending with a separator run.
        bounds = np.concatenate(
            [[0], np.flatnonzero(in_token[1:] != in_token[:-1]) + 1]
        )
        starts, ends = bounds[1::2], bounds[2::2]
        run_flags = np.bitwise_or.reduceat(flags, bounds).astype(np.int16)
        token_flags = run_flags[1::2]
        sep_flags = run_flags[::2]
        is_transition = (flags[1:] ^ flags[:-1]) & (_UPPER | _DIGIT) != 0
        is_transition &= in_token[1:] & in_token[:-1]
        transitions = np.bincount(
            ends.searchsorted(np.flatnonzero(is_transition)), minlength=len(ends)
        )
        token_counts = np.diff(starts.searchsorted(offsets))
        line_bounds = np.flatnonzero(sep_flags & _NEWLINE)

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[line_bounds[:-1]] = 0
            return shifted

        def lead(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[line_bounds[1:] - 1] = 0
            return shifted

        shape = _shape_features(token_flags, ends - starts)
        compound_shape, compound_transitions = _compound_features(
            token_flags, ends - starts, transitions, sep_flags
        )
        cue = _cue_word_features(data, starts, ends)
        # Weight context differently for plain words and for compounds with uppercase or digits.
        kind = (compound_shape >> 1) & 3
        templates = [
            shape,
            _transition_features(transitions, ends - starts),
            compound_shape,
            compound_transitions,
            lag(shape),
            lead(shape),
            sep_flags[:-1],
            sep_flags[1:],
            4 * cue + kind,
            4 * lag(cue) + kind,
            4 * lag(lag(cue)) + kind,
            4 * lead(cue) + kind,
            4
            * np.repeat(
                _file_type_features(token_flags, sep_flags, token_counts), token_counts
            )
            + kind,
        ]
        features = np.stack(templates, dtype=np.int16)
        features += (
            VALUES_PER_TEMPLATE * np.arange(NUM_TEMPLATES, dtype=np.int16)[:, None]
        )
        text_idx = np.repeat(np.arange(len(texts)), token_counts)
        line_lengths = np.diff(line_bounds)
        return cls(
            text_idx,
            starts - offsets[text_idx],
            ends - offsets[text_idx],
            features,
            line_lengths,
        )


def _shape_features(token_flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return 32 * _LENGTH_CLASS.take(lengths, mode="clip") + token_flags


def _transition_features(transitions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode the digit/uppercase/lowercase transition rate, which is high in keys, low in words."""
    return (
        8 * _LENGTH_CLASS.take(lengths, mode="clip")
        + _SWITCH_CLASS[16 * transitions // lengths]
    )


def _compound_features(
    token_flags: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    sep_flags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return shape and transition features of each token's compound (joined by ``_-+/.``)."""
    bounds = np.flatnonzero(sep_flags & ~(_JOINS | _DOT))
    lengths, transitions = (
        np.diff(lengths_to_offsets(values)[bounds]) for values in (lengths, transitions)
    )
    shapes = _shape_features(np.bitwise_or.reduceat(token_flags, bounds[:-1]), lengths)
    sizes = np.diff(bounds)
    return np.repeat(shapes, sizes), np.repeat(
        _transition_features(transitions, lengths), sizes
    )


def _cue_word_features(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lowercased = uint64_windows[starts] | np.uint64(0x2020202020202020)
    keys = lowercased & _PREFIX_MASKS.take(ends - starts, mode="clip")
    return lookup_sorted(
        _CUE_KEYS, np.arange(1, len(_CUE_KEYS) + 1, dtype=np.int16), keys, 0
    )


def _file_type_features(
    token_flags: np.ndarray, sep_flags: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Encode each text's assignment and digit density to distinguish config, code and prose."""

    def bin_density(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(
            np.flatnonzero(mask).searchsorted(lengths_to_offsets(token_counts))
        )
        return np.digitize(counts / token_counts.clip(min=1), [0.1, 0.25])

    return (
        3 * bin_density(sep_flags[:-1] & _ASSIGNS) + bin_density(token_flags & _DIGIT)
    ).astype(np.int16)
