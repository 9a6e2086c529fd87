"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is considered hot at roughly this row count. The number of hot keys is capped to bound
# the broadcast size; any beyond the cap go through the regular join.
HOT_KEY_MIN_ROWS = 50_000
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 20
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Join rows to a lookup table so that adaptive query execution (AQE) can handle skew.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A table just grouped by the keys would
    violate the first condition, and a later grouping by additional keys the second. A small lookup
    table is still broadcast.

    Every joined row is copied on output. ``columns`` are projected before the copy, which helps
    when only a few columns of a wide row are needed.
    """
    joined = rows.join(_clear_output_partitioning(lookup), keys, how)
    return _clear_output_partitioning(joined.select(*columns) if columns else joined)


def skew_safe_outer_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    crowded_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Full outer join rows, whose keys may repeat, to a lookup table with one row per key.

    Spark cannot split skewed partitions in a full outer join, so a lightweight job over the key
    columns first detects hot keys (about ``crowded_rows`` rows or more). Their rows use a broadcast
    join to avoid a shuffle. The set of detected keys affects the plan, never the result.
    """
    collected_keys = _find_hot_keys(rows, keys, crowded_rows).collect()
    if not collected_keys:
        return rows.join(lookup, keys, "full")
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(collected_keys, rows.select(keys).schema)
    )
    cold_lookup = lookup.join(hot_keys, keys, "anti")
    cold_joined = rows.join(hot_keys, keys, "anti").join(cold_lookup, keys, "full")
    hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "semi"))
    return cold_joined.unionByName(
        rows.join(hot_keys, keys, "semi").join(hot_lookup, keys, "left")
    )


def condense_crowded(
    rows: DataFrame,
    keys: list[str],
    condense: Callable[[DataFrame], DataFrame],
    crowded_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Pre-aggregate hot-key rows with ``condense`` to reduce skew in a window over the keys.

    Aggregating all rows would cost a full shuffle and barely shrink the other keys. The aggregated
    rows must be equivalent to the rows they replace, so that the result does not depend on which
    keys are detected as hot.
    """
    collected_keys = _find_hot_keys(rows, keys, crowded_rows).collect()
    if not collected_keys:
        return rows
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(collected_keys, rows.select(keys).schema)
    )
    join_condition = [rows[key].eqNullSafe(hot_keys[key]) for key in keys]
    aggregated = condense(rows.join(hot_keys, join_condition, "semi"))
    return rows.join(hot_keys, join_condition, "anti").unionByName(aggregated)


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_by: str,
    pairs_per_salt: int = 250_000,
) -> DataFrame:
    """Run a salted join for high fan-out keys, where ``crowd`` holds each row's match count.

    AQE sees only the small inputs, not the large output. Each key's rows are therefore salted by
    the hash of column ``salt_by``, and the matching ``right`` rows are replicated per salt, so that
    no task produces many more than ``pairs_per_salt`` pairs.
    """
    salted_keys = [*keys, "salt"]
    salt_counts = rows.groupBy(keys).agg(
        F.ceil(F.sum("crowd") / pairs_per_salt).alias("salts")
    )
    rows = lookup_join(rows, salt_counts, keys).withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), "salts")
    )
    replicated = lookup_join(right, rows.select(salted_keys).distinct(), keys)
    return (
        repartition_by_keys(rows, *salted_keys)
        .join(replicated.hint("merge"), salted_keys)
        .drop("salt", "salts")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small, compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def _find_hot_keys(rows: DataFrame, keys: list[str], crowded_rows: int) -> DataFrame:
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / crowded_rows)
    sample_counts = rows.select(keys).sample(fraction, seed=1).groupBy(keys).count()
    hot_keys = sample_counts.where(F.col("count") >= fraction * crowded_rows)
    return hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).select(keys)


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without shuffling any data."""
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)
