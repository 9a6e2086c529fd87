"""Helpers for running Python kernels on Arrow data, either per text chunk or per group."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.arrays import CHUNK_BYTES, iter_chunk_slices, run_start_mask
from paytally.operators.skew import repartition_by_keys

BATCH_BYTES = 1 << 22

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_BYTES = 1 << 20


class WorkerCachedObject:
    """A bounded-size broadcast object, deserialized once per Python worker and reused by tasks."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        # Use cloudpickle because a plain broadcast pickles the class by reference, not by value.
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """Return this worker's cached copy, deserializing it on first access."""
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache["pickled"])
        return cache["loaded"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already has a limit.

    A default batch of texts is far larger than a kernel's chunk size. It is copied off-heap several
    times, and both the executor and its Python workers retain that memory afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to the ``text`` column in chunks of bounded byte size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield kernel(texts[chunk].cast(pa.string()))
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_utf8())


def map_groups(
    df: DataFrame,
    key_col: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group rows by ``key_col``, a non-null numeric column, and apply ``kernel`` to each group.

    The caller must bound the group size. Unlike ``applyInArrow``, many small groups share a batch.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for group in _iter_groups(batches, key_col):
            if len(result := kernel(group)):
                results.append(result)
                buffered_bytes += result.nbytes
            if buffered_bytes >= _OUTPUT_BYTES:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)
        pa.default_memory_pool().release_unused()

    return (
        repartition_by_keys(df, key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(apply, schema)
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)]):
            if group_slices and keys[start] != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if group_slices:
        yield pa.concat_batches(group_slices)
