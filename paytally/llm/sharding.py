"""Partition documents into size-balanced shards with a k-d tree, using only native Spark functions.

Each leaf is a shard. Documents with similar metadata are co-located, so reading one language or
length range touches few shards. Each node is split at the weighted median of its widest dimension.
All medians of a tree level are computed together by iterative histogram refinement over one small
staged table, whose rows are scanned but never sorted or shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from paytally.llm.frames import (
    left_join_columns,
    broadcast_if_small,
    text_or_empty,
    unique_column_name,
)
from paytally.operators.ordering import add_row_number
from paytally.sources.workspace import stage

DIMENSIONS = ("lang", "source", "size")
# Each tree level has at most one node per shard, so this bounds the data collected to the driver
# and sent to the executors.
MAX_SHARDS = 1 << 18

_HISTOGRAM_BUCKETS = 2048
_COORDINATE_BITS = 16
_TIE_BITS = 30
_PIECE_BITS = 16
# Duplicate texts may be split across shards only if their total size, excluding one copy, exceeds
# this fraction of a shard.
_HEAVY_GROUP_RATIO = 0.01


@dataclass
class _TreeNode:
    """A node covering shards ``first`` to ``first + shards - 1``, with its median search state.

    The split point ``cut`` lies between the keys ``low`` and ``high``, ``quota`` bytes after
    ``low``.
    """

    first: int
    shards: int
    axis: int
    quota: int
    low: int = 0
    high: int = (1 << _COORDINATE_BITS + _TIE_BITS + _PIECE_BITS) - 1
    cut: int | None = None


_NODE_SCHEMA = "shards int, axis int, quota bigint, low bigint, high bigint, cut bigint"


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus 1) and ``text_hash``, treating null as empty."""
    text = text_or_empty()
    size = F.octet_length(text).cast("bigint") + 1
    return docs.withColumns({"size": size, "text_hash": F.xxhash64(text)})


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a 0-based row number within each shard ordered by ``doc_id``.

    Nodes are split until they reach ``target_bytes``, or the total size divided by ``shards``.
    Numeric dimensions are compared on a log scale and others by hash; null is a valid value. Ties
    are broken by text hash. Duplicate texts share a shard unless there are enough of them to cause
    skew. A text is never split, so some shards may be empty if texts are few or very long.
    Duplicate rows get separate slots, and other columns pass through. The input is staged and
    shuffled, so drop ``text`` first unless it is needed downstream.
    """
    row_id_col = unique_column_name(docs, "_serial")
    df = stage(docs.withColumn(row_id_col, F.monotonically_increasing_id()))
    total_bytes = df.agg(F.sum("size")).first()[0] or 1
    shards = math.ceil(total_bytes / target_bytes) if shards is None else shards
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards has to be between 1 and {MAX_SHARDS}")

    unit_col = unique_column_name(df, "_unit")
    point = F.array(*(_coordinate(df, name) for name in dimensions))
    df = _with_placement_units(
        df, unit_col, point, row_id_col, total_bytes / shards * _HEAVY_GROUP_RATIO
    )
    units_df = df.groupBy(F.col(unit_col)["key"].alias("key")).agg(
        F.sum("size").alias("weight"), F.min(F.col(unit_col)["point"]).alias("point")
    )
    leaves_df = _build_kd_tree(
        _normalize_coordinates(stage(units_df), len(dimensions)),
        shards,
        len(dimensions),
    )
    # Force a sort-merge join: Spark's size estimate for the units shrinks with each tree level
    # and could otherwise trigger a broadcast.
    leaves_df = leaves_df.withColumnRenamed("first", "shard").hint("merge")
    assigned_df = left_join_columns(df, F.col(unit_col)["key"], leaves_df, ["shard"])
    return _with_slots(assigned_df.drop(unit_col, row_id_col, "slot"))


def write_shards(docs: DataFrame, output_dir: str, **sharding_options) -> None:
    """Write the documents to a new directory as one Parquet file per shard, sorted by slot."""
    sharded_df = assign_shards(with_size_and_hash(docs), **sharding_options)
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_placement_units(
    df: DataFrame,
    unit_col: str,
    point: Column,
    row_id_col: str,
    heavy_threshold_bytes: float,
) -> DataFrame:
    """Add each row's placement unit, the indivisible group of rows assigned to one shard.

    A unit is either all duplicates of a text or one salted piece of a heavy duplicate group. The
    pieces of a group share one point, so they are adjacent along every axis.
    """
    group_col = unique_column_name(df, "_group")
    has_one_id = F.min("doc_id").eqNullSafe(F.max("doc_id")).alias("has_one_id")
    is_heavy = F.sum("size") - F.max("size") > heavy_threshold_bytes
    groups_df = df.groupBy(F.col("text_hash").alias("key")).agg(
        F.when(is_heavy, F.struct(has_one_id, F.min(point).alias("point"))).alias(
            group_col
        )
    )
    joined_df = left_join_columns(
        df,
        F.col("text_hash"),
        broadcast_if_small(stage(groups_df.dropna())),
        [group_col],
    )
    is_single_id = F.col(group_col)["has_one_id"]
    salt = (
        F.when(is_single_id, F.xxhash64(row_id_col))
        .when(~is_single_id, F.xxhash64("doc_id"))
        .otherwise(0)
    )
    key = F.struct("text_hash", F.pmod(salt, F.lit(1 << _PIECE_BITS)).alias("piece"))
    unit = F.struct(
        key.alias("key"), F.coalesce(F.col(group_col)["point"], point).alias("point")
    )
    return joined_df.withColumn(unit_col, unit).drop(group_col)


def _coordinate(df: DataFrame, col_name: str) -> Column:
    if not isinstance(df.select(col_name).schema[0].dataType, NumericType):
        return F.xxhash64(col_name).cast("double")
    value = F.coalesce(F.nanvl(F.col(col_name).cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.signum(value) * F.log1p(F.least(F.abs(value), F.lit(1e300)))


def _extent_aggregates(num_dims: int) -> list[Column]:
    axes = [F.col("point")[axis] for axis in range(num_dims)]
    return [
        F.array(*(F.min(axis) for axis in axes)).alias("lows"),
        F.array(*(F.max(axis) - F.min(axis) for axis in axes)).alias("widths"),
    ]


def _normalize_coordinates(units_df: DataFrame, num_dims: int) -> DataFrame:
    """Min-max scale each dimension to the same integer range so that widths are comparable."""
    lows, widths = units_df.agg(*_extent_aggregates(num_dims)).first()
    max_coord = (1 << _COORDINATE_BITS) - 1
    scaled = (
        F.round(
            (F.col("point")[axis] - (low or 0.0)) / (width or 1.0) * max_coord
        ).cast("bigint")
        for axis, (low, width) in enumerate(zip(lows, widths))
    )
    return units_df.withColumn("point", F.array(*scaled))


def _build_kd_tree(units_df: DataFrame, shards: int, num_dims: int) -> DataFrame:
    """Build the tree level by level and add ``first``, the shard number of each unit's leaf."""
    units_df, shard_counts = units_df.withColumn("first", F.lit(0)), {0: shards}
    while any(count > 1 for count in shard_counts.values()):
        node_stats = (
            units_df.groupBy("first")
            .agg(F.sum("weight"), *_extent_aggregates(num_dims))
            .collect()
        )
        nodes = [
            _TreeNode(
                first, count, widths.index(max(widths)), weight * (count // 2) // count
            )
            for first, weight, _, widths in node_stats
            if (count := shard_counts.get(first, 1)) > 1
        ]
        while pending_nodes := [node for node in nodes if node.cut is None]:
            _refine_medians(units_df, pending_nodes)
        shard_offset = F.when(
            _sort_key() >= F.col("cut"), F.shiftright("shards", 1)
        ).otherwise(0)
        units_df = _with_nodes(units_df, nodes).select(
            "key", "weight", "point", (F.col("first") + shard_offset).alias("first")
        )
        shard_counts = {node.first: node.shards // 2 for node in nodes}
        shard_counts |= {
            node.first + node.shards // 2: node.shards - node.shards // 2
            for node in nodes
        }
    return units_df


def _with_nodes(units_df: DataFrame, nodes: list[_TreeNode]) -> DataFrame:
    """Look up each unit's node in a literal array and add its fields, or nulls if it has none."""
    nodes_by_first = {node.first: asdict(node) for node in nodes}
    nodes_json = json.dumps(
        [
            nodes_by_first.get(first)
            for first in range(max(nodes_by_first, default=0) + 1)
        ]
    )
    node_lookup = F.from_json(F.lit(nodes_json), f"array<struct<{_NODE_SCHEMA}>>")
    # A plain projection would duplicate the lookup at each use, doubling the plan size per level.
    return units_df.select("*", F.inline(F.array(F.get(node_lookup, "first"))))


def _sort_key() -> Column:
    """Pack a unit's coordinate on its node's axis, text hash and piece into one integer key."""
    tiebreaker = F.pmod("key.text_hash", F.lit(1 << _TIE_BITS))
    text_key = F.shiftleft(F.col("point")[F.col("axis")], _TIE_BITS) + tiebreaker
    return F.shiftleft(text_key, _PIECE_BITS) + F.col("key.piece")


def _refine_medians(units_df: DataFrame, nodes: list[_TreeNode]) -> None:
    """Narrow each node's median range by one histogram pass. Set ``cut`` once one key remains."""
    keyed_df = _with_nodes(units_df, nodes).withColumn("place", _sort_key())
    bucket = F.expr(
        f"(place - low) div ((high - low) div {_HISTOGRAM_BUCKETS} + 1)"
    ).alias("bucket")
    bucket_bounds = F.min("place").alias("low"), F.max("place").alias("high")
    histogram_df = (
        keyed_df.where(F.col("place").between(F.col("low"), F.col("high")))
        .groupBy("first", "quota", bucket)
        .agg(F.sum("weight").alias("weight"), *bucket_bounds)
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("first").orderBy("bucket")
    )
    remaining_quota = (F.col("quota") - cumulative_weight + F.col("weight")).alias(
        "rest"
    )
    buckets_df = histogram_df.select("first", "low", "high", "weight", remaining_quota)
    nodes_by_first = {node.first: node for node in nodes}
    for first, low, high, weight, remaining in buckets_df.where(
        "rest >= 0 AND rest < weight"
    ).collect():
        node = nodes_by_first[first]
        node.low, node.high, node.quota = low, high, remaining
        if low == high:
            node.cut = low + (remaining > weight / 2)


def _with_slots(df: DataFrame) -> DataFrame:
    order_cols = ["doc_id", "text_hash"]
    packed_df = df.select("shard", *order_cols, F.struct("*").alias("row"))
    numbered_df = add_row_number(packed_df, ["shard"], order_cols)
    return numbered_df.select("row.*", (F.col("position") - 1).alias("slot"))
