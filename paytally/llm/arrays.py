"""Arrow and NumPy helpers for code that runs on executors."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 21


def build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(map(ord, characters)))


IS_ASCII_LETTER = build_byte_mask(string.ascii_letters)


class Words(NamedTuple):
    """Dictionary-encoded texts.

    Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, where each code indexes into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_segment_ids(np.diff(self.offsets))

    def spell(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of each text's words, given one list per distinct word."""
        gathered = word_lists.take(self.codes)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null text produces no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = parts.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = parts.offsets.to_numpy()
    empty_code = pc.index(encoded.dictionary, "").as_py()
    if empty_code < 0:
        return Words(encoded.dictionary, codes, offsets)
    empty_positions = np.flatnonzero(codes == empty_code)
    codes = np.delete(codes, empty_positions)
    distinct = pa.concat_arrays(
        [encoded.dictionary[:empty_code], encoded.dictionary[empty_code + 1 :]]
    )
    return Words(
        distinct,
        codes - (codes > empty_code),
        offsets - np.searchsorted(empty_positions, offsets),
    )


class MemoCache:
    """Memoize a vectorized ``compute`` function over strings.

    When the cache exceeds ``max_bytes``, the newer half is evicted, since frequent words tend to
    be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 1 << 25
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = self._values = None

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        if self._keys is None:
            self._keys, self._values = distinct_keys, self._compute(distinct_keys)
            return self._values
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        input_indices = pc.index_in(self._keys, distinct_keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._keys) + np.arange(len(misses))
            new_keys = distinct_keys.take(misses)
            self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
            self._keys = pa.concat_arrays([self._keys, new_keys])
        return self._values.take(cache_indices)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each smaller than ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def to_python_list(strings: pa.Array) -> list:
    """Convert to a list of Python strings or bytes. Many times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets, treating null as empty."""
    strings = strings.cast(pa.binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    hashes = map(xxhash.xxh3_64_intdigest, to_python_list(strings.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(strings))


def combine_hashes(prefix_hashes: np.ndarray, last_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hashes of its prefix and its last element."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += last_hashes
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment id of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each value."""
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[run_start_mask(values)]
