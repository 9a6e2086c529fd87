"""Merge-on-read upserts on plain Parquet.

Each write appends a directory, and reads return the latest revision of each key. Upserts are
idempotent, and their cost scales with the size of the change rather than the table. Small
directories are compacted, so only a few are active at a time.

A write is committed once its numbered manifest, which lists the active directories, exists. A job
that fails mid-write leaves the table unchanged, and the table's history never needs to be listed.
Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.operators.skew import lookup_join
from paytally.sources.workspace import (
    exists,
    escape_glob,
    read_text,
    get_folder_size,
    write_text,
)

BUCKETS = 8


@dataclass(frozen=True)
class _Manifest:
    revision: int = 0
    sizes: dict[str, int] = field(default_factory=dict)
    """Size in bytes of each active directory, oldest first."""
    batch_id: int | None = None
    buckets: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` that is upserted by ``keys``. A key may have multiple rows.

    A table without keys is append-only. In a keyed table, any partition or bucket columns used
    to prune a ``read`` must be key columns.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    partition_by: Sequence[str] = ()
    """Partition columns. Values must be non-null strings."""
    bucket_by: Sequence[str] = ()
    """Columns hashed to split each partition into ``buckets`` subdirectories."""
    buckets: int = BUCKETS
    """Bucket count for a new table. An existing table keeps its original count."""
    compact_after: int = 8
    """Maximum number of active directories before the most recent ones are compacted."""

    def load(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._commit(self._manifest(), 0, self._marked(df))

    def clear(self) -> None:
        """Truncate the table."""
        if self.live_folders():
            self.load(self._scan([]))

    def replace(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete the existing rows for the keys in ``cleared``.

        A streaming micro-batch is skipped if its ``batch_id`` matches the last commit.
        """
        manifest = self._manifest()
        if batch_id is not None and batch_id == manifest.batch_id:
            return
        changes = self._marked(df)
        if cleared is not None:
            tombstones = cleared.select(*self.keys, F.lit(True).alias("cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        manifest = self._commit(manifest, len(manifest.sizes), changes, batch_id)
        if len(manifest.sizes) > self.compact_after:
            retained_count = _count_uncompacted_folders(list(manifest.sizes.values()))
            merged = self._newest_rows(
                list(manifest.sizes)[retained_count:], F.lit(True)
            )
            compacted = merged if retained_count else merged.where("NOT cleared")
            self._commit(
                manifest, retained_count, compacted.hint("rebalance"), batch_id
            )

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``touching`` is given, prune the scan to the partitions its rows belong to, and to their
        buckets if it includes the bucket columns.
        """
        manifest = self._manifest()
        partition_filter = (
            F.lit(True) if touching is None else self._in_folders_of(touching, manifest)
        )
        df = self._newest_rows(list(manifest.sizes), partition_filter)
        return df.where("NOT cleared").select(StructType.fromDDL(self.schema).names)

    def publish(self, folder: str, partition_by: Sequence[str] = ()) -> None:
        """Export the current snapshot to a new directory as plain Parquet for other tools.

        As in any partitioned table, empty strings in ``partition_by`` columns are read back as null.
        """
        df = self.read().hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(folder)

    def live_folders(self) -> list[str]:
        """Return the active directories. Any others can be deleted once no reader uses them."""
        return [f"{self.path}/{folder}" for folder in self._manifest().sizes]

    def _newest_rows(self, folders: list[str], partition_filter: Column) -> DataFrame:
        df = self._scan(folders).where(partition_filter)
        if not self.keys or len(folders) < 2:
            return df
        max_revision = F.max("revision").alias("newest")
        latest_revisions = (
            self._scan(folders[1:])
            .where(partition_filter)
            .groupBy(self.keys)
            .agg(max_revision)
        )
        if set(self.keys) <= set(self.partition_by):
            # Safe to broadcast: there is at most one key per partition directory.
            latest_revisions = F.broadcast(latest_revisions)
        df = lookup_join(df, latest_revisions, self.keys, "left")
        return df.where(F.col("revision") >= F.coalesce("newest", F.lit(0)))

    def _in_folders_of(self, df: DataFrame, manifest: _Manifest) -> Column:
        """Build a partition pruning filter, collecting only one row per partition directory."""
        partition_cols = list(self.partition_by)
        if self.bucket_by and set(self.bucket_by) <= set(df.columns):
            df, partition_cols = self._with_bucket(df, manifest), [
                *partition_cols,
                "bucket",
            ]
        partition_key = F.concat_ws("/", *partition_cols)
        return partition_key.isin(
            [row[0] for row in df.select(partition_key).distinct().collect()]
        )

    def _with_bucket(self, df: DataFrame, manifest: _Manifest) -> DataFrame:
        bucket_hash = F.xxhash64(
            *(F.col(name).cast("string") for name in self.bucket_by)
        )
        return df.withColumn(
            "bucket", F.pmod(bucket_hash, F.lit(manifest.buckets or self.buckets))
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        typed_cols = [
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(self.schema)
        ]
        return df.select(*typed_cols, F.lit(False).alias("cleared"))

    def _commit(
        self,
        previous_manifest: _Manifest,
        retained_count: int,
        df: DataFrame,
        batch_id: int | None = None,
    ) -> _Manifest:
        """Commit ``df`` as a new revision on top of the oldest ``retained_count`` directories."""
        revision = previous_manifest.revision + 1
        partition_cols = list(self.partition_by)
        folder = f"revision={revision}/attempt={uuid4().hex}"
        df = df.select(*StructType.fromDDL(self.schema).names, "cleared")
        if self.bucket_by:
            df = self._with_bucket(df, previous_manifest)
            partition_cols = [*partition_cols, "bucket"]
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(partition_cols).parquet(f"{self.path}/{folder}")

        sizes = dict(list(previous_manifest.sizes.items())[:retained_count])
        sizes[folder] = get_folder_size(self.spark, f"{self.path}/{folder}")
        manifest = _Manifest(
            revision, sizes, batch_id, previous_manifest.buckets or self.buckets
        )
        write_text(
            self.spark, self._manifest_path(revision), json.dumps(asdict(manifest))
        )
        return manifest

    def _manifest(self) -> _Manifest:
        """Load the latest manifest by exponential search, which relies on contiguous revisions."""

        def is_missing(revision: int) -> bool:
            return not exists(self.spark, self._manifest_path(revision))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if latest_revision := bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        ):
            return _Manifest(
                **json.loads(
                    read_text(self.spark, self._manifest_path(latest_revision))
                )
            )
        return _Manifest()

    def _manifest_path(self, revision: int) -> str:
        return f"{self.path}/_manifests/{revision}.json"

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = (
            f"{self.schema}, cleared boolean, revision int, attempt string, bucket int"
        )
        if not folders:
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = (escape_glob(f"{self.path}/{folder}") for folder in folders)
        # Spark reads empty-string partition values back as null.
        restored_cols = {
            name: F.coalesce(name, F.lit("")) for name in self.partition_by
        }
        return reader.parquet(*paths).withColumns(restored_cols)


def _count_uncompacted_folders(sizes: list[int]) -> int:
    """Return how many of the oldest directories to exclude from compaction.

    Compaction takes the two newest directories, then adds older ones while each is at most twice
    the combined size of those already selected.
    """
    retained_count = len(sizes) - 2
    while retained_count and sizes[retained_count - 1] <= 2 * sum(
        sizes[retained_count:]
    ):
        retained_count -= 1
    return retained_count
