"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are searched once. ``jaccard_blocks`` groups candidate sets
into blocks, oversized blocks are split into tiles of bounded size, and within each tile
``divide_skip`` finds every set that reaches the required overlap. Shingles are compared by their
64-bit hashes.

A null text, or one without words, has an empty set and matches nothing. Long texts are not
truncated, and the similarity threshold is inclusive. Rows are keyed by id and text, so a duplicate
id does not link different texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import iter_chunk_slices, first_occurrence_mask
from paytally.llm.divide_skip import InvertedIndex
from paytally.llm.frames import (
    document_key,
    filter_documents_by_key,
    unique_column_name,
)
from paytally.llm.jaccard_blocks import (
    SimilarityConfig,
    assign_blocks,
    count_shared_shingles,
)
from paytally.llm.shingles import build_shingle_sets, digests_to_tags
from paytally.llm.tasks import (
    limit_arrow_batch_size,
    map_groups,
    map_texts,
    sanitize_utf8,
)
from paytally.operators.components import connected_components
from paytally.operators.skew import lookup_join
from paytally.sources.workspace import stage

SLICE_SETS = 1024
SLICE_SHINGLES = 1 << 20

# Rows with a null shingle are documents; the others hold a shingle's count in one chunk of texts.
_SHINGLE_STATS_SCHEMA = (
    "digest binary, size bigint, tag bigint, shingle bigint, key {key}"
)


class JaccardJoin:
    """Indexes documents by ``doc_id`` and ``text``; other columns do not affect matching.

    A task searches at most two slices at a time, each limited to roughly ``slice_sets`` sets and
    ``SLICE_SHINGLES`` shingles.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        slice_sets: int = SLICE_SETS,
    ) -> None:
        self._docs = docs
        self._similarity = similarity
        self._slice_sets = slice_sets
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(document_key().alias("key"), sanitize_utf8().alias("text"))
        schema = _SHINGLE_STATS_SCHEMA.format(
            key=texts.schema["key"].dataType.simpleString()
        )
        stats = stage(
            texts.mapInArrow(
                partial(_compute_shingle_stats, width=similarity.width), schema
            )
        )
        self._members = stats.where(F.col("shingle").isNull()).drop("shingle")
        total_shingles = self._members.agg(F.sum("size")).first()[0] or 0
        shingle_counts = stats.where(F.col("shingle").isNotNull())
        assignments = stage(
            assign_blocks(
                texts.select("text"), shingle_counts, total_shingles, similarity
            )
        )

        candidates = lookup_join(self._members, assignments, ["tag"], "semi")
        distinct_sets = stage(
            candidates.groupBy("digest", "tag", "size").agg(F.min("key").alias("key"))
        )
        self._blocks = stage(
            distinct_sets.join(assignments, "tag").select("block", "digest", "size")
        )
        shingle_struct = map_texts(
            partial(_build_shingle_structs, width=similarity.width),
            "digest binary, shingles array<bigint>",
        )
        representatives = filter_documents_by_key(
            docs.select("doc_id", "text"), distinct_sets, "semi"
        )
        self._sets = stage(
            representatives.select(shingle_struct.alias("set")).select("set.*")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``class_id`` and ``component_id`` for each input row.

        ``class_id`` is the smallest id among documents with an identical shingle set, and
        ``component_id`` is the smallest id in the connected component. Null ids sort last.
        """
        doc_id = F.col("key.doc_id")
        return self._grouped().select(
            doc_id,
            F.col("size").alias("n_shingles"),
            F.coalesce("class_id", doc_id).alias("class_id"),
            F.coalesce("keeper.doc_id", doc_id).alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once: ``class_id`` and a larger ``other_id``."""
        pairs = self._search(
            self._all_tiles(self._blocks, F.lit(False)), every_link=True
        )
        pairs = _canonicalize_pairs(pairs).distinct()
        ids = self._classes().select("digest", "class_id")
        for join_key, id_column in (("node", "class_id"), ("other", "other_id")):
            pairs = lookup_join(pairs, ids.toDF(join_key, id_column), [join_key])
        return _canonicalize_pairs(pairs.select("class_id", "other_id"))

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each component, plus all rows with empty sets."""
        rows = self._grouped().where(F.col("keeper").isNotNull())
        key_counts = rows.groupBy(
            "key", (F.col("key") == F.col("keeper")).alias("stays")
        ).count()
        duplicate_keys = stage(key_counts.where(~F.col("stays") | (F.col("count") > 1)))
        unique_docs = filter_documents_by_key(self._docs, duplicate_keys, "anti")
        if (retained_keys := duplicate_keys.where("stays")).isEmpty():
            return unique_docs
        key_column = unique_column_name(unique_docs, "_document")
        duplicates = filter_documents_by_key(
            self._docs, retained_keys, "semi"
        ).withColumn(key_column, document_key())
        return unique_docs.union(
            duplicates.dropDuplicates([key_column]).drop(key_column)
        )

    def _classes(self) -> DataFrame:
        return (
            self._members.where(F.col("size") > 0)
            .groupBy("digest")
            .agg(_min_key("key").alias("key"), F.count("*").alias("copies"))
            .withColumn("class_id", F.col("key.doc_id"))
        )

    def _grouped(self) -> DataFrame:
        """Return all members, with ``class_id`` and ``keeper`` set for exact and near duplicates."""
        components = self._linked_sets().withColumnRenamed("node", "digest")
        classes = stage(
            self._classes()
            .join(components, "digest", "left")
            .where(F.col("component").isNotNull() | (F.col("copies") > 1))
            .withColumn("component", F.coalesce("component", "digest"))
        )
        canonical_keys = classes.groupBy("component").agg(
            _min_key("key").alias("keeper")
        )
        labels = lookup_join(classes, canonical_keys, ["component"]).select(
            "digest", "class_id", "keeper"
        )
        return lookup_join(self._members, labels, ["digest"], "left")

    def _linked_sets(self) -> DataFrame:
        """Return the ``component`` of each linked set, computing as few edges as possible.

        An oversized block is first hash-partitioned into slices with two different seeds, and each
        slice is searched independently. This connects a large near-duplicate cluster at linear
        cost. Its members are then compared only with the rest of the block, not with each other.
        """
        slice_counts = self._blocks.groupBy("block").agg(
            self._slices(F.lit(True)).alias("slices")
        )
        members = stage(lookup_join(self._blocks, slice_counts, ["block"]))
        seed = F.explode(F.sequence(F.lit(1), F.least("slices", F.lit(2)))).alias(
            "deal"
        )
        slice_id = F.pmod(F.xxhash64("deal", "block", "digest"), "slices")
        slice_tiles = members.select("*", seed).select(
            F.xxhash64("block", "deal", slice_id).alias("tile"),
            "digest",
            F.lit(0).alias("side"),
        )
        initial_components = stage(connected_components(self._search(slice_tiles), []))
        if (oversized := members.where(F.col("slices") > 1)).isEmpty():
            return initial_components

        oversized = oversized.join(
            initial_components.withColumnRenamed("node", "digest"), "digest", "left"
        )
        sizes = (
            oversized.dropna(subset="component").groupBy("block", "component").count()
        )
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        oversized = stage(
            lookup_join(
                oversized, sizes.groupBy("block").agg(largest), ["block"], "left"
            )
        )
        is_resolved = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
        remaining_edges = self._search(self._all_tiles(oversized, is_resolved))
        return connected_components(remaining_edges.union(initial_components), [])

    def _slices(self, condition: Column) -> Column:
        load = F.greatest(F.lit(1 / self._slice_sets), F.col("size") / SLICE_SHINGLES)
        # Sum as decimals so the result is deterministic across task retries.
        return F.ceil(
            F.sum(F.when(condition, load).otherwise(0).cast("decimal(18,9)"))
        ).cast("int")

    def _all_tiles(self, members: DataFrame, is_resolved: Column) -> DataFrame:
        """Build tiles covering every pair of members in a block, unless both are resolved."""
        slice_counts = members.groupBy("block").agg(
            self._slices(~is_resolved).alias("open"),
            self._slices(is_resolved).alias("closed"),
        )
        digest_hash = F.xxhash64("digest")
        num_unresolved = F.col("open")
        slice_id = F.when(
            is_resolved, num_unresolved + F.pmod(digest_hash, "closed")
        ).otherwise(F.pmod(digest_hash, "open"))
        last_slice = (
            num_unresolved - 1 + F.when(is_resolved, 0).otherwise(F.col("closed"))
        )
        other_slice = F.explode(F.sequence(F.lit(0), last_slice))
        paired = lookup_join(
            members, slice_counts.where(num_unresolved > 0), ["block"]
        ).select("block", "digest", slice_id.alias("own"), other_slice.alias("partner"))
        tile = F.xxhash64(
            "block", F.least("own", "partner"), F.greatest("own", "partner")
        )
        side = F.signum(F.col("own") - F.col("partner")).cast("int")
        return paired.select(tile.alias("tile"), "digest", side.alias("side"))

    def _search(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        search = partial(
            _search_tile, percent=self._similarity.percent, every_link=every_link
        )
        # Force a sort-merge join: Spark's broadcast estimate misses that a member can be in many tiles.
        tile_sets = tiles.hint("merge").join(
            self._sets.dropDuplicates(["digest"]), "digest"
        )
        return stage(map_groups(tile_sets, "tile", search, "node binary, other binary"))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least(*pairs.columns), F.greatest(*pairs.columns)).toDF(
        *pairs.columns
    )


def _min_key(key_column: str) -> Column:
    """Aggregate to the key with the smallest id, ordering nulls last."""
    return F.min(F.struct(F.col(key_column)["doc_id"].isNull(), key_column))[key_column]


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            sets = build_shingle_sets(batch["text"][chunk], width)
            digests = sets.digests()
            members = {
                "digest": pa.array(digests, pa.binary()),
                "size": sets.sizes(),
                "tag": digests_to_tags(digests),
                "shingle": pa.nulls(len(digests), pa.int64()),
                "key": batch["key"][chunk],
            }
            tables = [pa.table(members), pa.table(count_shared_shingles(sets))]
            rows = pa.concat_tables(tables, promote_options="default")
            yield from rows.combine_chunks().to_batches()


def _build_shingle_structs(texts: pa.Array, width: int) -> pa.StructArray:
    sets = build_shingle_sets(texts, width)
    shingles = pa.ListArray.from_arrays(sets.offsets.astype(np.int32), sets.shingles)
    return pa.StructArray.from_arrays(
        [pa.array(sets.digests()), shingles], ["digest", "shingles"]
    )


def _search_tile(
    tile: pa.RecordBatch, percent: int, every_link: bool
) -> pa.RecordBatch:
    """Find similar pairs across a tile's two sides, or within the tile if all rows have side 0.

    Unless ``every_link`` is set, sets that are already connected are not compared, so the result
    is a spanning forest and never has more edges than sets.
    """
    tile = tile.take(np.argsort(tile["shingles"].value_lengths().to_numpy()))
    shingle_lists = tile["shingles"]
    sides = tile["side"].to_numpy()
    index = InvertedIndex(
        shingle_lists.values.to_numpy(), shingle_lists.offsets.to_numpy()
    )
    component_ids = np.arange(len(tile))
    sources = []
    targets = []
    for query in range(1, len(tile)):
        candidates = index.merge_short_lists(query, percent)
        candidates = candidates.where(sides[candidates.sets] == -sides[query])
        if every_link or len(candidates.sets) < 2:
            matches = index.probe_long_lists(candidates)
        else:
            # Probe each component's best candidate first, which usually lets us skip the others.
            candidates = candidates.where(np.argsort(candidates.lacking))
            is_best = first_occurrence_mask(component_ids[candidates.sets])
            matches = index.probe_long_lists(candidates.where(is_best))
            is_pending = ~is_best & ~np.isin(
                component_ids[candidates.sets], component_ids[matches]
            )
            matches = np.append(
                matches, index.probe_long_lists(candidates.where(is_pending))
            )
            matches = matches[first_occurrence_mask(component_ids[matches])]
        for target in matches.tolist():
            sources.append(query)
            targets.append(target)
            if not every_link:
                component_ids[component_ids == component_ids[target]] = query
    endpoints = (
        tile["digest"].take(np.array(indices, np.int64))
        for indices in (sources, targets)
    )
    return pa.record_batch(list(endpoints), ["node", "other"])
