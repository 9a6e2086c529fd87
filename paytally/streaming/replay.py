"""Backfill a streaming job's tables by replaying historical data through it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.sources.workspace import (
    create_folder,
    resolve_hadoop_path,
    escape_glob,
    new_temp_path,
)
from paytally.streaming.job import await_all


def replay(
    start_job: Callable[..., list[StreamingQuery]],
    *tables: DataFrame,
    num_batches: int = 3,
    seed: int = 0,
) -> None:
    """Randomly split the tables into ``num_batches`` batches and run the job on each in turn.

    ``start_job`` takes one stream per table. The job stops after every batch and restarts from its
    checkpoint, as it would under a scheduler.
    """
    sources = [_ReplaySource(table, num_batches, seed) for table in tables]
    for batch_index in range(num_batches):
        for source in sources:
            source.land(batch_index)
        await_all(start_job(*(source.stream for source in sources)))


class _ReplaySource:
    def __init__(self, table: DataFrame, num_batches: int, seed: int) -> None:
        self._spark = table.sparkSession
        self._folder = new_temp_path(self._spark, "replay")
        batched_df = table.withColumn("delivery", F.floor(F.rand(seed) * num_batches))
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        landing_folder = create_folder(self._spark, f"{self._folder}/landed")
        reader = self._spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(escape_glob(landing_folder))

    def land(self, batch_index: int) -> None:
        _, source_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/waiting/delivery={batch_index}"
        )
        file_system, target_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/landed/{batch_index}"
        )
        if file_system.exists(source_path) and not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"Could not deliver {source_path}")
