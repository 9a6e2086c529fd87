"""T-occurrence search in an inverted index, inside a task.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008). A set that is on T of a query's lists is on at least T - L of them once the L
longest are set aside. So only the short lists are merged, and the long ones are probed by binary
search for the few sets that are left.
"""

import heapq
import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from paytally.llm.arrays import lengths_to_segment_ids, run_start_mask

# The paper's coefficient for the number of long lists.
_MU = 0.0085
# The merge counts this many consecutive sets at once, which suits numpy better than one at a time.
_STRIDE = 1024
_PROBE_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Candidates:
    """Sets that are on enough short lists, each ``lacking`` so many hits on the ``long_lists``."""

    sets: np.ndarray
    lacking: np.ndarray
    long_lists: np.ndarray

    def where(self, chosen: np.ndarray) -> "Candidates":
        """Some of the candidates."""
        return Candidates(self.sets[chosen], self.lacking[chosen], self.long_lists)


def required_overlap(size, other_size, percent: int):
    """The least overlap with which two sets reach a Jaccard similarity of ``percent``."""
    return -(-percent * (size + other_size) // (100 + percent))


class InvertedIndex:
    """For each token, the sets that hold it. Sets are numbered in rising order of size."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._sizes = np.diff(offsets).astype(np.int64)
        order = np.argsort(tokens, kind="stable")
        # All lists lie in one sorted array: an entry is its list's base plus the set's number.
        bases = (np.cumsum(run_start_mask(tokens[order])) - 1) * len(self._sizes)
        self._entries = bases + lengths_to_segment_ids(self._sizes)[order]
        self._places = np.empty(len(order), np.int64)
        self._places[order] = np.arange(len(order))

    def merge_short_lists(self, query: int, percent: int) -> Candidates:
        """The sets before ``query`` that may still reach the similarity."""
        size = self._sizes[query]
        smallest = np.searchsorted(self._sizes, -(-percent * size // 100))
        least = required_overlap(size, self._sizes[smallest], percent)
        ends = self._places[self._offsets[query] : self._offsets[query + 1]]
        bases = self._entries[ends] - query
        starts = np.searchsorted(self._entries, bases + smallest)
        by_length = np.argsort(starts - ends)[: np.count_nonzero(ends - starts)]
        if len(by_length) < least:
            return Candidates(*np.empty((3, 0), np.int64))
        longest = ends[by_length[0]] - starts[by_length[0]]
        count = min(least - 1, int(least / (_MU * math.log2(longest) + 1)))
        short = by_length[count:]
        sets, hits = self._merge_skip(
            bases[short], starts[short], ends[short], least - count
        )
        lacking = required_overlap(size, self._sizes[sets], percent) - hits
        return Candidates(sets, lacking, bases[by_length[:count]]).where(
            lacking <= count
        )

    def probe_long_lists(self, candidates: Candidates) -> np.ndarray:
        """The candidates that reach their required overlap."""
        sets = candidates.sets
        lacking = candidates.lacking
        lists = candidates.long_lists[::-1]
        while len(lists) and len(sets):
            count = _PROBE_BATCH_SIZE // len(sets) + 1
            wanted = lists[:count, None] + sets
            lists = lists[count:]
            found = self._entries.take(
                np.searchsorted(self._entries, wanted), mode="clip"
            )
            lacking = lacking - (found == wanted).sum(axis=0)
            in_reach = lacking <= len(lists)
            sets, lacking = sets[in_reach], lacking[in_reach]
        return sets

    def _merge_skip(
        self, bases: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The sets that are on at least ``least`` of the lists, and on how many."""
        entries = memoryview(self._entries)
        found = [np.empty((2, 0), np.int64)]
        heads = self._entries[starts] - bases
        heap = list(zip(heads.tolist(), bases.tolist(), starts.tolist(), ends.tolist()))
        heapq.heapify(heap)
        while len(heap) >= least:
            behind = [heapq.heappop(heap) for _ in range(least)]
            # No set before the last of these heads is on enough lists, so all skip ahead to it.
            pivot = behind[-1][0]
            while heap and heap[0][0] < pivot + _STRIDE:
                behind.append(heapq.heappop(heap))
            runs = []
            for _, base, start, end in behind:
                start = bisect_left(entries, base + pivot, start, end)
                stop = bisect_left(entries, base + pivot + _STRIDE, start, end)
                runs.append(entries[start:stop])
                if stop < end:
                    heapq.heappush(heap, (entries[stop] - base, base, stop, end))
            hits = np.bincount(
                np.frombuffer(b"".join(runs), np.int64) % len(self._sizes) - pivot
            )
            enough = np.flatnonzero(hits >= least)
            found.append(np.stack([enough + pivot, hits[enough]]))
        return tuple(np.concatenate(found, axis=1))
