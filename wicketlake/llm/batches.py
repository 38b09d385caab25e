"""Helpers for processing Arrow text batches with NumPy in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wicketlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 4 * 2**20


def map_text_batches(
    text: Column,
    transform: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``transform`` to slices of a non-null text column, replacing invalid UTF-8 first."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(transform, iter_slices(batch, slice_bytes))

    return arrow_udf(transform_batches, result_type)(make_valid_utf8(text))


def iter_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield slices of whole texts, each exceeding ``slice_bytes`` by at most its last text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.unique(byte_offsets // slice_bytes, return_index=True)[1]
    for start, stop in zip(slice_starts, [*slice_starts[1:], len(texts)]):
        yield texts[start:stop].cast(pa.string())


def to_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array delimited by ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word dictionary, indices and per-text offsets."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    encoded = pieces.values.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return (
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy()[is_word],
        offsets,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Binary-search the sorted ``keys`` for each query and return its value, or ``default``."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
