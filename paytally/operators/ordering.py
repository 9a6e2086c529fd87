"""Skew-safe ordered window operations that avoid processing a whole group in one task.

A window partitioned by group would send the largest employer to a single task. These functions
split groups into slices, compute within each slice and propagate only one aggregate per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.operators.skew import lookup_join
from paytally.sources.workspace import checkpoint

_ROWS_PER_SLICE = 65_536
# The group keys are packed into a struct because joins compare struct fields null-safely.
_SLICE_KEYS = ["_group", "_slice"]


def add_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per group, including the current row.

    The order of rows that tie on ``order_cols`` is nondeterministic.
    """
    sliced = _assign_range_slices(df, [*group_cols, *order_cols]).withColumn(
        "_group", F.struct(*group_cols)
    )
    # Only a slice's first group can start in an earlier slice, so this has at most one row per partition.
    offsets = (
        sliced.groupBy(_SLICE_KEYS)
        .agg(F.sum(value).alias("_weight"))
        .select(
            *_SLICE_KEYS,
            F.sum("_weight").over(_preceding_slices_window()).alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(_SLICE_KEYS)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(F.broadcast(offsets), _SLICE_KEYS, "left").select(
        *df.columns,
        (F.coalesce("_carried", F.lit(0)) + F.sum(value).over(running_window)).alias(
            output_col
        ),
    )


def add_row_number(
    df: DataFrame,
    group_cols: list[str],
    order_cols: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number within each group."""
    return add_running_total(df, group_cols, order_cols, F.lit(1), output_col)


def add_part_number(
    staged: DataFrame, group_cols: list[str], order_cols: Sequence[str], part_size: int
) -> DataFrame:
    """Add a 1-based ``part`` that splits each ordered group into chunks of ``part_size`` rows.

    ``order_cols`` must be unique within a group. Only the keys of multi-part groups are sorted.
    """
    keys = staged.select(*group_cols, *order_cols)
    large_groups = keys.groupBy(group_cols).count().where(F.col("count") > part_size)
    if large_groups.isEmpty():
        return staged.withColumn("part", F.lit(1))
    numbered = add_row_number(
        lookup_join(keys, large_groups, group_cols, "semi"), group_cols, order_cols
    )
    first_rows = numbered.where((F.col("position") - 1) % part_size == 0)
    boundaries = first_rows.groupBy(group_cols).agg(
        F.collect_list(F.struct(*order_cols)).alias("_starts")
    )
    part_number = F.size(
        F.filter("_starts", lambda start: start <= F.struct(*order_cols))
    )
    chunked = lookup_join(staged, boundaries, group_cols, "left").withColumn(
        "part", F.greatest(part_number, F.lit(1))
    )
    return chunked.drop("_starts")


def forward_fill(
    df: DataFrame,
    group_cols: list[str],
    index_col: str,
    value_col: str,
    slice_rows: int = _ROWS_PER_SLICE,
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` within each group, ordered by row number ``index_col``."""
    sliced = df.withColumns(
        {
            "_group": F.struct(*group_cols),
            "_slice": F.floor(F.col(index_col) / slice_rows),
        }
    )
    last_non_null = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(index_col))
    )
    previous_values = (
        sliced.groupBy(_SLICE_KEYS)
        .agg(last_non_null.alias("_closing"))
        .select(
            *_SLICE_KEYS,
            F.last("_closing", True).over(_preceding_slices_window()).alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    filled_in_slice = F.last(value_col, True).over(
        Window.partitionBy(_SLICE_KEYS).orderBy(index_col)
    )
    joined = lookup_join(sliced, previous_values, _SLICE_KEYS, "left")
    return joined.withColumn(value_col, F.coalesce(filled_in_slice, "_carried")).select(
        df.columns
    )


def _preceding_slices_window() -> WindowSpec:
    window = Window.partitionBy("_group").orderBy("_slice")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_range_slices(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition the rows into evenly sized slices and add the partition ID as ``_slice``.

    The input partition ID breaks ties, so that rows sharing a hot key are split too. Both that ID
    and the sampled range bounds could change on recomputation after an executor is lost; the
    checkpoints keep them stable.
    """
    with_partition_id = checkpoint(df).withColumn("_origin", F.spark_partition_id())
    repartitioned = with_partition_id.repartitionByRange(*order_cols, "_origin").drop(
        "_origin"
    )
    return checkpoint(repartitioned.withColumn("_slice", F.spark_partition_id()))
