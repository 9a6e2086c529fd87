"""Count the distinct pages that contain each token window, across all groups of a large host.

Nearly all windows occur on one page, and their hashes alone would be larger than the input, so
counting takes two passes. The first uses short fingerprints to get an upper bound on each page
count, which prunes most windows. The second counts the remaining windows by their full keys.
A fingerprint collision only means that an extra key is shuffled.

In both passes, groups shuffle sorted, packed integers to buckets of bounded size and receive the
totals in the same order. A group emits each value at most a few times, so frequent content such
as a footer does not skew a bucket.
"""

import struct
import zlib
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import (
    to_python_list,
    combine_hashes,
    run_start_mask,
    sorted_distinct,
)
from paytally.llm.tasks import map_groups
from paytally.operators.skew import repartition_by_keys

FINGERPRINT_SHUFFLE_SCHEMA = (
    "group bigint, route bigint, bucket bigint, numbers binary, weights binary"
)
# Rows with an identity hold the keys of a page that may also be in other groups, for deduplication.
KEY_SHUFFLE_SCHEMA = (
    f"{FINGERPRINT_SHUFFLE_SCHEMA}, identity bigint, host bigint, parts bigint"
)

_TOTALS_SCHEMA = "group bigint, bucket bigint, of_keys boolean, totals binary"
_GROUPS_PER_BUCKET = 8
# A host's fingerprint space scales with its HTML size, and its key space with its group count.
_FINGERPRINTS_PER_BYTE = 4
_KEYS_PER_GROUP = 1 << 46
_HEADER_FORMAT = "<qIB"

_ArrowData = pa.RecordBatch | pa.Table


class HostGroup(NamedTuple):
    """One of the ``parts`` groups into which a host is partitioned."""

    group: int
    host: int
    parts: int

    @property
    def key_range(self) -> int:
        """The size of the host's key space."""
        return min(self.parts * _KEYS_PER_GROUP, np.iinfo(np.int64).max)

    def send(
        self, values: np.ndarray, limit: int, weights: np.ndarray | None = None
    ) -> dict:
        """Range-partition sorted values below ``limit`` into ``FINGERPRINT_SHUFFLE_SCHEMA`` columns."""
        buckets = values // (limit // -(-self.parts // _GROUPS_PER_BUCKET))
        starts = np.flatnonzero(run_start_mask(buckets))
        spans = [slice(*bounds) for bounds in pairwise([*starts, len(values)])]
        return {
            "group": [self.group] * len(spans),
            "route": _mix_hashes(np.full(len(spans), self.host), buckets[starts]).view(
                np.int64
            ),
            "bucket": buckets[starts],
            "numbers": [pack_sorted(values[span]) for span in spans],
            "weights": [
                None if weights is None else _pack_counts(weights[span])
                for span in spans
            ],
        }


class Windows(NamedTuple):
    """A group's token windows, each with its hash, page and whether it counts at section level.

    ``pages`` indexes into ``identities`` and ``scopes``. A page's first scope is its host, and the
    rest are sections of that host. Pages with the same identity count once, even across groups.
    Section counts can be skipped for windows on fewer than ``min_section_pages`` pages of the host.
    """

    group: HostGroup
    group_bytes: int
    min_section_pages: int
    hashes: np.ndarray
    pages: np.ndarray
    in_sections: np.ndarray
    identities: np.ndarray
    scopes: np.ndarray

    def send_prints(self, window_ids: np.ndarray) -> pa.RecordBatch:
        """Return the group's fingerprints as ``FINGERPRINT_SHUFFLE_SCHEMA`` rows.

        Identical windows must have the same value in ``window_ids``.
        """
        identities, identity_indices = np.unique(self.identities, return_inverse=True)
        hashes = np.zeros(window_ids.max() + 1, np.uint64)
        hashes[window_ids] = self.hashes
        page_counts = np.bincount(
            sorted_distinct(window_ids << 32 | identity_indices[self.pages]) >> 32
        )
        fingerprints = self._prints(hashes).repeat(
            np.minimum(page_counts, self.min_section_pages)
        )
        fingerprints = np.sort(np.append(fingerprints, self._prints(identities)))
        return _to_record_batch(self.group.send(fingerprints, self._print_range()))

    def send_keys(self, totals: pa.Table) -> pa.Table:
        """Return ``KEY_SHUFFLE_SCHEMA`` rows for windows that may repeat, given fingerprint ``totals``."""
        keys, identities, maybe_duplicate = self._candidates(totals)
        distinct_keys, page_counts = np.unique(keys, return_counts=True)
        key_counts = _to_record_batch(
            self.group.send(distinct_keys, self.group.key_range, page_counts)
        )
        keys, identities = keys[maybe_duplicate], identities[maybe_duplicate]
        starts = np.flatnonzero(run_start_mask(identities))
        dedup_columns = {
            "numbers": [
                pack_sorted(keys[start:end])
                for start, end in pairwise([*starts, len(keys)])
            ],
            "identity": identities[starts] ^ self.group.host,
            "host": [self.group.host] * len(starts),
            "parts": [self.group.parts] * len(starts),
        }
        tables = [pa.table(key_counts), pa.table(_to_record_batch(dedup_columns))]
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def counter(
        self, totals: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a lookup of each window's page count in a scope from fingerprint and key ``totals``."""
        key_index = pd.Index(sorted_distinct(self._candidates(totals)[0]))
        page_counts = np.append(_unpack_ordered_totals(totals, of_keys=True), 1)
        return lambda windows, scope: page_counts[
            key_index.get_indexer(self._keys(windows, scope))
        ]

    def _candidates(
        self, totals: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys that may repeat, their page identities and a possible-duplicate mask.

        Results are sorted by identity and key. The mask marks pages that may also be in another group.
        """
        fingerprints = np.append(
            self._prints(self.hashes), self._prints(self.identities)
        )
        upper_bounds = _unpack_ordered_totals(totals, of_keys=False)
        repeated = pd.Index(sorted_distinct(fingerprints)[upper_bounds > 1])
        upper_bounds = np.append(upper_bounds[upper_bounds > 1], 1)[
            repeated.get_indexer(fingerprints)
        ]
        upper_bounds, identity_bounds = np.split(upper_bounds, [len(self.hashes)])
        frequent = np.flatnonzero(
            (upper_bounds >= self.min_section_pages) & self.in_sections
        )
        windows_by_scope = [
            np.flatnonzero(upper_bounds > 1),
            *[frequent] * (self.scopes.shape[1] - 1),
        ]
        keys = np.concatenate(list(map(self._keys, windows_by_scope, self.scopes.T)))
        pages = self.pages[np.concatenate(windows_by_scope)]
        order = np.lexsort([keys, self.identities[pages]])
        order = order[run_start_mask(keys[order], self.identities[pages[order]])]
        return (
            keys[order],
            self.identities[pages[order]],
            identity_bounds[pages[order]] > 1,
        )

    def _print_range(self) -> int:
        return self.group.parts * self.group_bytes * _FINGERPRINTS_PER_BYTE

    def _prints(self, hashes: np.ndarray) -> np.ndarray:
        return _below(hashes, self._print_range())

    def _keys(self, windows: np.ndarray, scope: np.ndarray) -> np.ndarray:
        scopes = scope[self.pages[windows]]
        return _below(_mix_hashes(self.hashes[windows], scopes), self.group.key_range)


def aggregate_fingerprint_counts(
    fingerprints: DataFrame, min_section_pages: int
) -> DataFrame:
    """Return each ``group``'s host-wide fingerprint counts, capped at ``min_section_pages``."""
    return map_groups(
        fingerprints,
        "route",
        lambda bucket: _sum_bucket_weights(bucket, min_section_pages),
        _TOTALS_SCHEMA,
    )


def aggregate_key_counts(keys: DataFrame) -> DataFrame:
    """Return the host-wide distinct page count of each ``group``'s keys."""
    routed = keys.withColumn("route", F.coalesce("identity", "route"))
    corrections = map_groups(
        routed, "route", _subtract_duplicate_counts, FINGERPRINT_SHUFFLE_SCHEMA
    )

    def merge_counts(key_rows: pa.Table, correction_rows: pa.Table) -> pa.Table:
        key_counts = key_rows.filter(key_rows["identity"].is_null()).select(
            correction_rows.column_names
        )
        return _sum_bucket_weights(pa.concat_tables([key_counts, correction_rows]))

    # Both sides of the cogroup read all rows, so the input is computed and shuffled only once.
    buckets = (
        repartition_by_keys(routed, "route")
        .groupBy("route")
        .cogroup(corrections.groupBy("route"))
    )
    return buckets.applyInArrow(merge_counts, _TOTALS_SCHEMA)


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode and Rice-code a non-empty, sorted array of non-negative integers."""
    deltas = np.diff(values, prepend=values[0]).astype("<i8")
    width = max(int(deltas.sum() // len(deltas)).bit_length() - 1, 1)
    low = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    ends = np.cumsum((deltas >> width) + 1)
    high = np.zeros(ends[-1], np.uint8)
    high[ends - 1] = 1
    header = struct.pack(_HEADER_FORMAT, values[0], len(deltas), width)
    return header + np.packbits(np.append(low, high)).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_sorted``."""
    first, count, width = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low = np.zeros((count, 64), np.uint8)
    low[:, :width] = bits[: count * width].reshape(count, width)
    high = np.diff(np.flatnonzero(bits[count * width :].view(bool)), prepend=-1) - 1
    return first + np.cumsum(
        high << width | np.packbits(low, bitorder="little").view("<i8")
    )


def _sum_bucket_weights(bucket: _ArrowData, max_count: int | None = None) -> _ArrowData:
    """For each row with a non-null group, return the total weight of each of its distinct values."""
    row_values = list(map(unpack_sorted, to_python_list(bucket["numbers"])))
    values = np.concatenate([np.empty(0, np.int64), *row_values])
    if of_keys := not bucket["weights"].null_count:
        unique_values, inverse = np.unique(values, return_inverse=True)
        totals = np.bincount(inverse, _unpack_counts(bucket["weights"])).astype(
            np.int64
        )
    else:
        values.sort()
        unique_values, duplicate_counts = np.unique(
            values[~run_start_mask(values)], return_counts=True
        )
        totals = np.minimum(duplicate_counts + 1, max_count)
    unique_values, totals = pd.Index(unique_values), np.append(totals, 1)
    group_rows = np.flatnonzero(bucket["group"].is_valid())
    row_totals = (
        totals[
            unique_values.get_indexer(row_values[row][run_start_mask(row_values[row])])
        ]
        for row in group_rows
    )
    result = bucket.select(["group", "bucket"]).take(group_rows)
    result = result.append_column("of_keys", pa.repeat(of_keys, len(group_rows)))
    return result.append_column(
        "totals", pa.array(map(_pack_counts, row_totals), pa.binary())
    )


def _subtract_duplicate_counts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Emit negative weights so that a page counted by several groups contributes only once."""
    if rows["identity"].null_count:
        return rows[:0].drop_columns(["identity", "host", "parts"])
    keys = np.sort(
        np.concatenate(list(map(unpack_sorted, to_python_list(rows["numbers"]))))
    )
    keys, duplicate_counts = np.unique(keys[~run_start_mask(keys)], return_counts=True)
    null_group = HostGroup(None, rows["host"][0].as_py(), rows["parts"][0].as_py())
    return _to_record_batch(
        null_group.send(keys, null_group.key_range, -duplicate_counts)
    )


def _unpack_ordered_totals(totals: pa.Table, of_keys: bool) -> np.ndarray:
    selected = totals.filter(totals["of_keys"].to_numpy() == of_keys).sort_by("bucket")
    return _unpack_counts(selected["totals"])


def _to_record_batch(columns: dict) -> pa.RecordBatch:
    fields = [
        (name, "binary" if name in ("numbers", "weights") else "int64")
        for name in columns
    ]
    return pa.record_batch(columns, schema=pa.schema(fields))


def _pack_counts(counts: np.ndarray) -> bytes:
    """Compress mostly small integers by splitting them into byte planes and deflating those."""
    size = np.min_scalar_type(-np.abs(counts).max() - 1).itemsize
    planes = counts.astype(f"<i{size}").view(np.uint8).reshape(-1, size).T
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS, strategy=zlib.Z_RLE)
    return bytes([size]) + compressor.compress(planes.tobytes()) + compressor.flush()


def _unpack_counts(packed_counts: pa.Array) -> np.ndarray:
    counts = [np.empty(0, np.int64)]
    for packed in to_python_list(packed_counts):
        planes = np.frombuffer(zlib.decompress(packed[1:], -zlib.MAX_WBITS), np.uint8)
        counts.append(planes.reshape(packed[0], -1).T.ravel().view(f"<i{packed[0]}"))
    return np.concatenate(counts)


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return combine_hashes(left.view(np.uint64), right.view(np.uint64))


def _below(hashes: np.ndarray, limit: int) -> np.ndarray:
    return (hashes.view(np.uint64) % np.uint64(limit)).view(np.int64)
