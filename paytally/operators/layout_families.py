"""Cluster invoices into layout families by the Jaccard similarity of their header rows.

Headers are deduplicated first, then bucketed by prefix filtering: bucket keys are combinations of
headings, chosen so that any two similar headers are guaranteed to share a bucket. Within a bucket,
each header is compared only with the shortest one (the hub), avoiding an all-pairs comparison.

Wide headers that remain unresolved are also bucketed using the pigeonhole principle. Prefix
filtering separates headers by their rare headings, pigeonhole bucketing by many common ones. Both
find all of a header's matches, so each header uses whichever needs fewer comparisons.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, starmap
from math import ceil, comb, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.cells import distinct_headers
from paytally.operators.components import connected_components
from paytally.operators.skew import lookup_join, salted_join, repartition_by_keys
from paytally.sources.workspace import stage

# Minimum Jaccard similarity between the heading sets of two similar headers.
SIMILARITY = Fraction("0.85")

# Combination limit that determines how many headings make up a bucket key.
_CHOICES = 256

_LAYOUT = ["fornecedor", "signature"]
_CROWD = ["bucket", "other_kind", "other_linked"]


@dataclass(frozen=True)
class _BucketComparison:
    """Confirmed edges and unresolved candidates from comparing bucket members with their hubs."""

    links: DataFrame
    hopes: DataFrame
    """Each ``node`` paired with every group (by bucket and kind, of size ``crowd``) it may match."""
    crowds: DataFrame
    """The members (``other``) of those candidate groups."""


def cluster_layouts(layouts: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """Assign each invoice file to a family: a connected component of similar headers."""
    files = stage(
        layouts.where(F.col("header_row").isNotNull()).select(
            "file_id", "fornecedor", distinct_headers("headings").alias("signature")
        )
    )
    distinct = stage(
        files.groupBy(_LAYOUT).agg(
            F.min("file_id").alias("node"), F.count("*").alias("files")
        )
    )
    components = connected_components(
        _build_similarity_edges(distinct, similarity), scope=[]
    )
    members = distinct.join(components, "node", "left").select(
        *_LAYOUT, "files", F.coalesce("component", "node").alias("family_id")
    )
    family_sizes = members.groupBy("family_id").agg(
        F.sum("files").alias("family_files"), F.count("*").alias("family_layouts")
    )
    return lookup_join(
        files, lookup_join(members, family_sizes, ["family_id"]), _LAYOUT
    ).select("file_id", "fornecedor", *family_sizes.columns)


def _build_similarity_edges(distinct: DataFrame, similarity: Fraction) -> DataFrame:
    """Return enough edges between similar headers to connect every family."""
    prefix_result = _compare_with_hubs(
        _assign_buckets(distinct, similarity), distinct, similarity
    )
    if prefix_result.hopes.isEmpty():
        return prefix_result.links
    unresolved = distinct.join(
        prefix_result.hopes.select("node").distinct(), "node", "semi"
    )
    pigeonhole_result = _compare_with_hubs(
        _assign_pigeonhole_buckets(unresolved, similarity), distinct, similarity
    )

    candidates = prefix_result.hopes.withColumn("way", F.lit(1)).unionByName(
        pigeonhole_result.hopes.withColumn("way", F.lit(-1))
    )
    cheaper_strategy = F.when(F.sum(F.col("way") * F.col("crowd")) > 0, -1).otherwise(1)
    selected = stage(
        candidates.join(
            candidates.groupBy("node").agg(cheaper_strategy.alias("way")),
            ["node", "way"],
        )
    )
    pairs = salted_join(
        selected, prefix_result.crowds.union(pigeonhole_result.crowds), _CROWD, "node"
    )
    remaining_edges = _similar(pairs.where("node != other"), distinct, similarity)
    return prefix_result.links.union(pigeonhole_result.links).union(remaining_edges)


def _compare_with_hubs(
    members: DataFrame, distinct: DataFrame, similarity: Fraction
) -> _BucketComparison:
    """Compare each bucket member with the bucket's hub, its shortest header.

    A ``whole`` bucket is keyed by all the headings two headers share, so both are at least as
    similar to the hub as to each other and hub edges suffice. Only wide headers have other buckets.
    In those, a pair stays unresolved unless both link to the hub or their kinds rule out a match.
    """
    members = stage(members)
    max_overlap = F.least("kind.shareable", "other_kind.shareable")
    total_size = F.col("kind.size") + F.col("other_kind.size")
    could_be_similar = _meets_jaccard_threshold(max_overlap, total_size, similarity)

    hub = F.min(
        F.struct(F.col("kind").alias("other_kind"), F.col("node").alias("other"))
    )
    hubs = members.groupBy("bucket").agg(hub.alias("hub")).select("bucket", "hub.*")
    hub_pairs = stage(lookup_join(members, hubs, ["bucket"]).where("node != other"))
    edges = stage(_similar(hub_pairs.where(could_be_similar), distinct, similarity))

    flagged_members = stage(
        hub_pairs.where("NOT whole")
        .join(edges.withColumn("linked", F.lit(True)), ["node", "other"], "left")
        .select("bucket", "kind", F.col("linked").isNotNull().alias("linked"), "node")
    )
    group_members = flagged_members.toDF(*_CROWD, "other")
    group_sizes = group_members.groupBy(_CROWD).agg(
        F.count("*").alias("crowd"), F.min("other").alias("first")
    )
    is_unresolved = F.expr(
        "NOT (linked AND other_linked) AND (crowd > 1 OR first != node)"
    )
    candidates = lookup_join(flagged_members, group_sizes, ["bucket"]).where(
        could_be_similar & is_unresolved
    )
    return _BucketComparison(
        edges, stage(candidates.select("node", *_CROWD, "crowd")), group_members
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, similarity: Fraction
) -> Column:
    return (
        overlap * similarity.denominator
        >= (total_size - overlap) * similarity.numerator
    )


def _similar(pairs: DataFrame, distinct: DataFrame, similarity: Fraction) -> DataFrame:
    pairs = pairs.select("node", "other").distinct()
    for side in ("node", "other"):
        pairs = lookup_join(
            pairs, distinct.select("node", "signature").toDF(side, f"of_{side}"), [side]
        )
    overlap = F.size(F.array_intersect("of_node", "of_other"))
    total_size = F.size("of_node") + F.size("of_other")
    return pairs.where(
        _meets_jaccard_threshold(overlap, total_size, similarity)
    ).select("node", "other")


def _assign_buckets(distinct: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign headers to prefix buckets. ``kind`` holds a header's size and maximum overlap."""
    heading_key = ["fornecedor", "heading"]
    occurrences = distinct.select(
        "node", "fornecedor", F.explode("signature").alias("heading")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "heading")))["heading"]
    prefixes = _prefix_combinations(
        F.count("*"), F.count_if(F.col("count") == 1), similarity
    )
    bucket_hashes = (
        F.xxhash64(F.lit(seed), "fornecedor", "whole", "chosen").alias(seed)
        for seed in "ab"
    )
    return (
        lookup_join(occurrences, occurrences.groupBy(heading_key).count(), heading_key)
        .groupBy("node", "fornecedor")
        .agg(rarest_first.alias("headings"), prefixes.alias("choices"))
        .select("node", "fornecedor", "headings", F.inline("choices"))
        .withColumn(
            "chosen",
            F.transform("places", lambda position: F.get("headings", position)),
        )
        .withColumn("kind", F.struct(F.size("headings").alias("size"), "shareable"))
        .select("node", "kind", "whole", F.struct(*bucket_hashes).alias("bucket"))
    )


def _prefix_combinations(
    size: Column, unique_count: Column, similarity: Fraction
) -> Column:
    """Return every combination of positions that a header's rarest shared headings could occupy.

    The first ``unique_count`` headings occur in no other header, and headings that a combination
    skips are not shared either. The number of headings in a bucket key depends only on the overlap,
    so both headers of a pair use the same key length.
    """

    def enumerate_prefixes(size: int, unique_count: int) -> list[dict]:
        prefix_lengths = {}
        for overlap in range(size - unique_count, ceil(size * similarity) - 1, -1):
            max_diff, key_length = floor(overlap / similarity) - overlap, 1
            while (
                key_length < overlap
                and comb(key_length + 1 + max_diff, max_diff) <= _CHOICES
            ):
                key_length += 1
            prefix_lengths[key_length, key_length == overlap] = (
                key_length + size - overlap
            )
        return [
            {
                "whole": covers_overlap,
                "places": positions,
                "shareable": (
                    key_length
                    if covers_overlap
                    else key_length + size - 1 - positions[-1]
                ),
            }
            for (key_length, covers_overlap), prefix_length in prefix_lengths.items()
            for positions in combinations(
                range(unique_count, prefix_length), key_length
            )
        ]

    @F.arrow_udf("array<struct<whole: boolean, places: array<int>, shareable: int>>")
    def prefixes_udf(sizes: pa.Array, unique_counts: pa.Array) -> pa.Array:
        shape_to_index = {}
        rows = zip(sizes.to_pylist(), unique_counts.to_pylist())
        indices = [
            shape_to_index.setdefault(shape, len(shape_to_index)) for shape in rows
        ]
        fields = {
            "whole": pa.bool_(),
            "places": pa.list_(pa.int32()),
            "shareable": pa.int32(),
        }
        return pa.array(
            starmap(enumerate_prefixes, shape_to_index), pa.list_(pa.struct(fields))
        ).take(indices)

    return prefixes_udf(size, unique_count)


def _assign_pigeonhole_buckets(headers: DataFrame, similarity: Fraction) -> DataFrame:
    """Hash each header's headings into parts and derive a bucket key from each combination of parts.

    Headers that differ in at most ``max_diff`` headings differ in at most that many parts.
    """

    def compute_bucket_keys(hashes: np.ndarray) -> np.ndarray:
        overlaps = range(ceil(len(hashes) * similarity), len(hashes) + 1)
        exact_diffs = (floor(overlap / similarity) - overlap for overlap in overlaps)
        bucket_keys = []
        # Round large differences up to limit how many ways a very wide header is partitioned.
        for max_diff in {
            diff if diff < 8 else 1 << diff.bit_length() for diff in exact_diffs
        }:
            key_length = 1
            while (
                key_length < 2 * max_diff
                and comb(max_diff + key_length + 1, max_diff) <= _CHOICES
            ):
                key_length += 1
            part_hashes = np.random.default_rng(max_diff).integers(
                1 << 62, size=max_diff + key_length
            )
            np.add.at(part_hashes, hashes % len(part_hashes), hashes)
            bucket_keys.append(
                part_hashes[
                    list(combinations(range(len(part_hashes)), key_length))
                ].sum(axis=1)
            )
        return np.concatenate(bucket_keys)

    @F.arrow_udf("array<bigint>")
    def bucket_keys_udf(heading_hashes: pa.Array) -> pa.Array:
        return pa.array(
            (compute_bucket_keys(row.values.to_numpy()) for row in heading_hashes),
            pa.list_(pa.int64()),
        )

    bucket_key = F.explode(
        bucket_keys_udf(F.transform("signature", lambda heading: F.xxhash64(heading)))
    )
    size = F.size("signature")
    return (
        repartition_by_keys(headers, "node")
        .withColumn("name", bucket_key)
        .select(
            "node",
            F.struct(size.alias("size"), size.alias("shareable")).alias("kind"),
            F.lit(False).alias("whole"),
            F.struct(
                F.xxhash64("fornecedor").alias("a"), F.col("name").alias("b")
            ).alias("bucket"),
        )
    )
