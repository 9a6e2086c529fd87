"""Base class and helpers for the streaming jobs.

No job sets a watermark, because invoice lines that arrive weeks late must still be counted. Every
micro-batch ends in idempotent upserts, so retrying a batch after a failure neither loses nor
duplicates data.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paytally.sources.stored import BUCKETS, StoredTable
from paytally.sources.workspace import stage, temporary_stages

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


class StreamJob:
    """A streaming job that stores its tables and checkpoints in one folder.

    ``trigger`` holds the arguments for ``DataStreamWriter.trigger``. By default the job processes
    all available data and stops; pass ``{"processingTime": "1 minute"}`` to keep it running.

    Tables that a batch reads for lookups are partitioned by month and into ``buckets`` hash
    buckets, so only the relevant partitions are scanned. Aim for a few hundred MB per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
        buckets: int = BUCKETS,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._trigger = trigger
        self._buckets = buckets

    def _table(
        self, name: str, schema: str, keys: list[str], bucket_by: Sequence[str] = ()
    ) -> StoredTable:
        path = f"{self._folder}/{name}"
        partition_by = ["ciclo"] if bucket_by else []
        return StoredTable(
            self._spark, path, schema, keys, partition_by, bucket_by, self._buckets
        )

    def _hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch and read it back in the job's session, where AQE handles skew."""
        return stage(batch_df, reader=self._spark)

    def _each_batch(
        self, stream: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(self._spark):
                handler(batch_df, batch_id)

        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/progress/{name}")
            .trigger(**self._trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def _upsert(
        self, stream: DataFrame, name: str, table: StoredTable
    ) -> StreamingQuery:
        return self._each_batch(
            stream, name, lambda batch_df, _: table.replace(batch_df)
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
