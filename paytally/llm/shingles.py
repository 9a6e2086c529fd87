"""Texts as sets of hashed word shingles, inside a task."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paytally.llm.arrays import (
    combine_hashes,
    first_occurrence_mask,
    hash_strings,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)


class ShingleSets(NamedTuple):
    """Set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``: distinct 64-bit hashes, sorted."""

    shingles: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """128 bits for each set, which only equal sets share."""
        bounds = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end]) for start, end in bounds
        ]

    def distinct(self) -> tuple["ShingleSets", np.ndarray]:
        """Each different set once, and its tag."""
        tags = digests_to_tags(self.digests())
        is_first = first_occurrence_mask(tags)
        shingles = self.shingles[np.repeat(is_first, self.sizes())]
        return (
            ShingleSets(shingles, lengths_to_offsets(self.sizes()[is_first])),
            tags[is_first],
        )


def digests_to_tags(digests: list[bytes]) -> np.ndarray:
    """The first halves of digests. They stand for sets where a collision only costs time."""
    return np.frombuffer(b"".join(digests), np.int64)[::2]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Each text's runs of ``width`` words, with A to Z in lower case.

    A text of fewer words has one shingle, and a text without words none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    # Padding after each text fills up the one shingle of a short text.
    gaps = np.repeat(words.offsets[1:], width - 1)
    padded = np.insert(hash_strings(words.distinct)[words.codes], gaps, 0)
    hashes = padded[: len(padded) - width + 1]
    for step in range(1, width):
        hashes = combine_hashes(hashes, padded[step : step + len(hashes)])

    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    sizes = np.maximum(counts - width + 1, counts > 0)
    hashes = hashes.view(np.int64)
    runs = [
        np.sort(hashes[at : at + size])
        for at, size in zip(starts.tolist(), sizes.tolist())
    ]
    shingles = np.concatenate(runs)
    offsets = lengths_to_offsets(sizes)
    is_new = run_start_mask(shingles)
    is_new[offsets[:-1][sizes > 0]] = True
    repeats = np.flatnonzero(~is_new)
    return ShingleSets(shingles[is_new], offsets - np.searchsorted(repeats, offsets))
