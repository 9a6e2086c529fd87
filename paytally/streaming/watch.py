"""Keep a folder's audit up to date as files are added, overwritten and deleted.

Spark's file source reads each path only once, so each poll lists the folder instead and compares
every slot's active file with the last audited one by path, modification time and size.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.model import INVOICE_KEY, RESULT_SCHEMA, RUN_KEY, TOLERANCE
from paytally.operators.problems import ERROR_SCHEMA
from paytally.operators.routing import (
    SLOT_KEYS,
    is_ledger,
    route_files,
    find_unrecognized_files,
)
from paytally.operators.skew import lookup_join
from paytally.plans.concurrency import run_concurrently
from paytally.plans.sheet_audit import audit_sheets
from paytally.sources.folders import list_folder, read_listed_files
from paytally.sources.sheets import Workbooks
from paytally.sources.tables import FILE_SCHEMA
from paytally.sources.workspace import stage, temporary_stages
from paytally.streaming.job import StreamJob
from paytally.suppliers import BUILT_IN, Registry

# The coarsest mtime resolution among common file systems is two seconds.
_MTIME_RESOLUTION_SECONDS = 2


class FolderWatch(StreamJob):
    """Audits ``input_folder`` and stores the ``results`` and ``errors`` tables in ``folder``.

    A slot's active file is the most recently modified one; ties go to the greatest file name.
    ``empresa_id`` and ``ciclo`` are defaults for files whose folder path does not specify them.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        folder: str,
        registry: Registry = BUILT_IN,
        tolerance: Decimal = TOLERANCE,
        empresa_id: int = 0,
        ciclo: str = "unknown",
        every: str = "1 minute",
    ) -> None:
        super().__init__(spark, folder, {"processingTime": every})
        self._watched = input_folder
        self._owner = (empresa_id, ciclo)
        self._registry = registry
        self._tolerance = tolerance
        audited_schema = f"{FILE_SCHEMA}, slot string, version bigint, digest string"
        results_schema = f"{RESULT_SCHEMA}, invoice_file string, ledger_file string"
        self._audited = self._table("audited", audited_schema, RUN_KEY)
        self.results = self._table("results", results_schema, RUN_KEY)
        self.errors = self._table("errors", ERROR_SCHEMA, RUN_KEY)

    def start(self) -> list[StreamingQuery]:
        """Poll the folder at the ``every`` interval until the query is stopped."""
        rate_stream = self._spark.readStream.format("rate").load()
        return [self._each_batch(rate_stream, "clock", lambda *_: self.refresh())]

    def refresh(self) -> int:
        """Poll the folder once, audit the changed runs and return their count."""
        with temporary_stages(self._spark):
            active_files = stage(self._active_files())
            audited_files = self._audited.read()
            candidate_runs = _find_changed_runs(
                active_files, audited_files, "file_id", "version"
            ).union(
                audited_files.where(_needs_content_check(audited_files)).select(RUN_KEY)
            )
            candidate_runs = stage(candidate_runs.distinct())
            files = read_listed_files(
                self._watched, stage(active_files.join(candidate_runs, RUN_KEY, "semi"))
            )
            files = stage(files.withColumn("digest", F.sha2("content", 256)))
            previous_files = audited_files.join(candidate_runs, RUN_KEY, "semi")
            changed_runs = stage(
                _find_changed_runs(
                    files, previous_files, "file_id", "version", "digest"
                )
            )
            if count := changed_runs.count():
                self._audit(files.join(changed_runs, RUN_KEY, "semi"), changed_runs)
            return count

    def unrecognized(self) -> DataFrame:
        """Return the files currently in the folder whose names match no routing rule."""
        return find_unrecognized_files(self._routed_files(), self._registry)

    def _routed_files(self) -> DataFrame:
        return route_files(
            list_folder(self._spark, self._watched, *self._owner), self._registry
        )

    def _active_files(self) -> DataFrame:
        file_metadata = F.struct(
            "arrived_at", "file_name", "file_id", "version", "path"
        )
        latest_file = F.max(file_metadata).alias("file")
        return (
            self._routed_files()
            .dropna()
            .groupBy(SLOT_KEYS)
            .agg(latest_file)
            .select(*SLOT_KEYS, "file.*")
        )

    def _audit(self, files: DataFrame, runs: DataFrame) -> None:
        audit = audit_sheets(Workbooks(files), self._registry, self._tolerance)
        ledgers = files.where(is_ledger()).select(
            *RUN_KEY, F.col("file_name").alias("ledger_file")
        )
        file_names = (
            files.select(*SLOT_KEYS, "file_name")
            .toDF(*INVOICE_KEY, "invoice_file")
            .join(ledgers, RUN_KEY)
        )
        run_concurrently(
            self._spark,
            lambda: self.results.replace(
                lookup_join(audit.results, file_names, INVOICE_KEY), cleared=runs
            ),
            lambda: self.errors.replace(audit.errors, cleared=runs),
        )
        # Write this last so an interrupted audit is retried on the next poll.
        self._audited.replace(files, cleared=runs)


def _find_changed_runs(
    files: DataFrame, previous_files: DataFrame, *compare_columns: str
) -> DataFrame:
    combined = files.select(*SLOT_KEYS, *compare_columns).union(
        previous_files.select(*SLOT_KEYS, *compare_columns)
    )
    return (
        combined.groupBy(combined.columns)
        .count()
        .where("count = 1")
        .select(RUN_KEY)
        .distinct()
    )


def _needs_content_check(audited_files: DataFrame) -> Column:
    """Flag the newest files for a content check, as an overwrite may have left mtime unchanged."""
    mtime = F.unix_seconds("arrived_at")
    [max_mtime] = (
        audited_files.where("arrived_at <= current_timestamp()")
        .agg(F.max(mtime))
        .first()
    )
    return mtime >= (max_mtime or 0) - _MTIME_RESOLUTION_SECONDS
