"""Blocking for the Jaccard similarity join, with no false negatives.

Shingles are put in a global order, with the most frequent last. Two similar sets share at least T
shingles in their prefixes under that order (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). A set can therefore skip the T - 1 longest inverted lists of its prefix: the
shortest list it shares with any match is among the remaining lists of both sets. Each list maps to
a block identified by its smallest member tag. The lists of a near-duplicate cluster mostly map to
the same few blocks, and a set that appears in fewer than T lists is assigned to no block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.arrays import (
    to_byte_buffer,
    iter_chunk_slices,
    from_byte_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from paytally.llm.shingles import ShingleSets, build_shingle_sets
from paytally.llm.tasks import WorkerCachedObject, map_groups

# Cap on the most frequent shingles to broadcast. The selection affects cost, not the result.
MAX_COMMON_SHINGLES = 1 << 19

_SIGHTED_FROM, _COMMON_FROM = 3, 32
_SHINGLES_PER_BUCKET = 1 << 21
_LONGER_THAN_ANY_LIST = 1 << 30


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (``percent``) and shingle size in words (``width``)."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width has to be positive, and the percentage from 1 to 100"
            )

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's shingles that a match can lack, plus a margin."""
        return np.minimum(
            sizes, sizes - self._smallest_partner(sizes) + _size_margin(sizes)
        )

    def shared_in_prefixes(self, sizes: np.ndarray) -> np.ndarray:
        """Return T, the minimum overlap between a set's prefix and that of any match."""
        min_match_sizes = self._smallest_partner(sizes)
        return np.minimum(min_match_sizes, _size_margin(min_match_sizes))

    def _smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * sizes.astype(np.int64) // 100)


def _size_margin(sizes: np.ndarray) -> np.ndarray:
    return sizes // 5 + 4


def count_shared_shingles(sets: ShingleSets) -> dict[str, np.ndarray]:
    """Return the set count and smallest tag of shingles in several distinct sets of a chunk."""
    sets, tags = sets.distinct()
    sorted_shingles = np.sort(sets.shingles)
    shifted = sorted_shingles[_SIGHTED_FROM - 1 :]
    shared = np.unique(shifted[shifted == sorted_shingles[: len(shifted)]])
    indices = pd.Index(shared).get_indexer(sets.shingles)
    hits = np.flatnonzero(indices >= 0)
    min_tags = np.full(len(shared), np.iinfo(np.int64).max)
    np.minimum.at(
        min_tags, indices[hits], tags[np.searchsorted(sets.offsets, hits, "right") - 1]
    )
    return {"shingle": shared, "size": np.bincount(indices[hits]), "tag": min_tags}


def assign_blocks(
    texts: DataFrame,
    shingle_counts: DataFrame,
    total_shingles: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return (set ``tag``, ``block``) pairs such that any two similar sets share a block.

    Only prefix postings are shuffled, packed into buckets of bounded size. Postings of common
    shingles are bucketed by set instead of by shingle, which avoids building inverted lists that
    span a large part of the corpus.
    """
    top_shingles = (
        shingle_counts.groupBy("shingle")
        .agg(F.sum("size").alias("size"), F.min("tag").alias("tag"))
        .where(F.col("size") >= _COMMON_FROM)
        .orderBy(F.desc("size"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    common = WorkerCachedObject(
        texts.sparkSession, _CommonShingles(top_shingles.toArrow())
    )
    buckets = total_shingles // _SHINGLES_PER_BUCKET + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sets = build_shingle_sets(batch["text"][chunk], similarity.width)
                yield _build_postings(
                    *sets.distinct(), common.value, buckets, similarity
                )

    postings = texts.mapInArrow(
        emit_postings, "bucket bigint, shingles binary, holders binary"
    )
    memberships = map_groups(
        postings,
        "bucket",
        lambda bucket: _count_block_memberships(bucket, common.value, similarity),
        "tag bigint, needed bigint, length bigint, block bigint, lists bigint",
    )
    longest_first = Window.partitionBy("tag").orderBy(F.desc("length"), "block")
    cumulative = memberships.withColumn("passed", F.sum("lists").over(longest_first))
    return (
        cumulative.where(F.col("passed") >= F.col("needed"))
        .select("tag", "block")
        .distinct()
    )


class _CommonShingles:
    """Ranks common shingles from least to most frequent, keeping those of one block adjacent."""

    def __init__(self, table: pa.Table) -> None:
        shingles, sizes, tags = (column.to_numpy() for column in table.columns)
        magnitudes = np.log2(sizes).astype(np.int64)
        order = np.lexsort([tags, magnitudes])
        self._shingles = pd.Index(shingles[order])
        self.lengths = _LONGER_THAN_ANY_LIST + magnitudes[order]
        self.blocks = tags[order]

    def ranks(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's rank, or -1 if it is not common."""
        return self._shingles.get_indexer(shingles)


def _build_postings(
    sets: ShingleSets,
    tags: np.ndarray,
    common: _CommonShingles,
    buckets: int,
    similarity: SimilarityConfig,
) -> pa.RecordBatch:
    """Pack each bucket's prefix shingles in runs by set, with each run's tag, set size and length."""
    sizes = sets.sizes()
    ranks = common.ranks(sets.shingles)
    order = np.argsort(
        lengths_to_segment_ids(sizes) * (MAX_COMMON_SHINGLES + 1) + ranks, kind="stable"
    )
    lengths = similarity.prefix_length(sizes)
    set_ids = lengths_to_segment_ids(lengths)
    prefix = order[
        np.arange(len(set_ids)) + (sets.offsets - lengths_to_offsets(lengths))[set_ids]
    ]
    shingles = sets.shingles[prefix]
    bucket_ids = np.where(ranks[prefix] < 0, shingles, tags[set_ids]) % buckets

    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_ids, shingles, set_ids = bucket_ids[order], shingles[order], set_ids[order]
    run_starts, bucket_starts = (
        np.flatnonzero(run_start_mask(*keys))
        for keys in ([bucket_ids, set_ids], [bucket_ids])
    )
    run_lengths = np.diff(run_starts, append=len(bucket_ids))
    run_metadata = np.stack(
        [tags[set_ids[run_starts]], sizes[set_ids[run_starts]], run_lengths], axis=1
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "shingles": _pack_int64(shingles, bucket_starts),
            "holders": _pack_int64(
                run_metadata.ravel(), 3 * np.searchsorted(run_starts, bucket_starts)
            ),
        }
    )


def _pack_int64(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return from_byte_buffer(values.view(np.uint8), 8 * np.append(starts, len(values)))


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return to_byte_buffer(packed)[0].view(np.int64)


def _count_block_memberships(
    bucket: pa.RecordBatch, common: _CommonShingles, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Count the shared inverted ``lists`` of each set in a bucket, by ``length`` and ``block``."""
    shingles = _unpack_int64(bucket["shingles"])
    tags, sizes, run_lengths = _unpack_int64(bucket["holders"]).reshape(-1, 3).T
    ranks = common.ranks(shingles)
    shared = np.flatnonzero(
        pd.Series(shingles).duplicated(keep=False).to_numpy() | (ranks >= 0)
    )
    run_ids = lengths_to_segment_ids(run_lengths)[shared]
    order = np.lexsort([tags[run_ids], sizes[run_ids], shingles[shared]])
    order = order[run_start_mask(shingles[shared[order]], tags[run_ids[order]])]
    shingles = shingles[shared[order]]
    ranks = ranks[shared[order]]
    tags = tags[run_ids[order]]
    sizes = sizes[run_ids[order]]

    # Length filter: split a list where the preceding sets are too small to match the following ones.
    is_list_start = run_start_mask(shingles)
    is_list_start[1:] |= 100 * sizes[:-1] < similarity.percent * sizes[1:]
    starts = np.flatnonzero(is_list_start)
    member_counts = np.diff(starts, append=len(is_list_start))
    lengths = np.repeat(member_counts, member_counts)
    blocks = np.repeat(np.minimum.reduceat(tags, starts), member_counts)
    is_common = ranks >= 0
    lengths[is_common] = common.lengths[ranks[is_common]]
    blocks[is_common] = common.blocks[ranks[is_common]]

    min_overlap = similarity.shared_in_prefixes(sizes)
    rows = pa.table(
        {"tag": tags, "needed": min_overlap, "length": lengths, "block": blocks}
    )
    grouped = rows.filter(lengths > 1).group_by(rows.column_names, use_threads=False)
    columns = [
        column.combine_chunks()
        for column in grouped.aggregate([([], "count_all")]).columns
    ]
    return pa.record_batch(columns, [*rows.column_names, "lists"])
