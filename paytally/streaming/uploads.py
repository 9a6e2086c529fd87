"""Streaming jobs for upload events, which may be late, out of order or duplicated."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.model import RESULT_SCHEMA, RUN_KEY, TOLERANCE
from paytally.operators.corrections import filter_newer_versions
from paytally.operators.problems import ERROR_SCHEMA
from paytally.operators.routing import (
    SLOT_KEYS,
    arrival_sort_key,
    is_ledger,
    get_latest_file_per_slot,
    route_files,
)
from paytally.operators.skew import lookup_join
from paytally.plans.concurrency import run_concurrently
from paytally.plans.sheet_audit import audit_sheets
from paytally.sources.sheets import Workbooks
from paytally.sources.tables import FILE_COLUMNS, FILE_SCHEMA, SCHEMAS
from paytally.sources.workspace import stage
from paytally.streaming.job import StreamJob
from paytally.suppliers import BUILT_IN, Registry

_READY_SCHEMA = "empresa_id bigint, ciclo string, ledger_at timestamp, invoice_at timestamp, ready_at timestamp"


class ActiveFilesJob(StreamJob):
    """Upserts each slot's latest file into ``active`` and unrouted files into ``unrecognized``."""

    def __init__(
        self, spark: SparkSession, folder: str, registry: Registry = BUILT_IN, **options
    ):
        super().__init__(spark, folder, **options)
        self._registry = registry
        self.active = self._table("active", f"{FILE_SCHEMA}, slot string", SLOT_KEYS)
        self.unrecognized = self._table("unrecognized", FILE_SCHEMA, ["file_id"])

    def start(self, uploads: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of upload events."""
        # Group files without a slot by file ID so they do not replace each other.
        unrecognized_id = F.when(F.col("slot").isNull(), F.col("file_id")).alias(
            "stray"
        )
        latest_files = (
            route_files(uploads, self._registry)
            .groupBy(*SLOT_KEYS, unrecognized_id)
            .agg(F.max(arrival_sort_key("file_name")).alias("file"))
            .select(*SLOT_KEYS, "file.*")
        )
        return [self._each_batch(latest_files, "active", self._store)]

    def _store(self, batch_df: DataFrame, _: int) -> None:
        files = self._hold(batch_df)
        run_concurrently(
            self._spark,
            lambda: self.active.replace(files.where(F.col("slot").isNotNull())),
            lambda: self.unrecognized.replace(files.where(F.col("slot").isNull())),
        )


class ReadyCyclesJob(StreamJob):
    """Upserts auditable runs into ``ready`` and inserts each into ``announcements`` once."""

    def __init__(
        self, spark: SparkSession, folder: str, registry: Registry = BUILT_IN, **options
    ):
        super().__init__(spark, folder, **options)
        self._registry = registry
        self.ready = self._table("ready", _READY_SCHEMA, RUN_KEY)
        self.announcements = self._table(
            "announcements", f"{_READY_SCHEMA}, batch_id bigint", RUN_KEY
        )

    def start(self, uploads: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of upload events."""
        ready_runs = (
            route_files(uploads, self._registry)
            .groupBy(RUN_KEY)
            .agg(
                F.min(F.when(is_ledger(), F.col("arrived_at"))).alias("ledger_at"),
                F.min(F.when(~is_ledger(), F.col("arrived_at"))).alias("invoice_at"),
            )
            .dropna(subset=["ledger_at", "invoice_at"])
            .withColumn("ready_at", F.greatest("ledger_at", "invoice_at"))
        )
        return [self._each_batch(ready_runs, "ready", self._store)]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        runs = self._hold(batch_df)
        new_runs = runs.join(self.announcements.read(), RUN_KEY, "anti")
        run_concurrently(
            self._spark,
            lambda: self.ready.replace(runs),
            lambda: self.announcements.replace(
                new_runs.withColumn("batch_id", F.lit(batch_id))
            ),
        )


class WorkbookAuditJob(StreamJob):
    """Re-audits a run when one of its active files changes, updating ``results`` and ``errors``.

    Files without a slot are listed in ``unrecognized``. The binary content of the ``active`` files
    is persisted in a separate table rather than in Spark's state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry = BUILT_IN,
        tolerance: Decimal = TOLERANCE,
        **options,
    ) -> None:
        super().__init__(spark, folder, **options)
        self._registry = registry
        self._tolerance = tolerance
        self.active = self._table(
            "active", f"{FILE_SCHEMA}, slot string", SLOT_KEYS, bucket_by=RUN_KEY
        )
        contents_schema = f"{SCHEMAS['workbooks']}, slot string"
        self._contents = self._table(
            "contents", contents_schema, SLOT_KEYS, bucket_by=RUN_KEY
        )
        self.results = self._table("results", RESULT_SCHEMA, RUN_KEY)
        self.errors = self._table("errors", ERROR_SCHEMA, RUN_KEY)
        self.unrecognized = self._table("unrecognized", FILE_SCHEMA, ["file_id"])

    def start(self, workbooks: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of workbooks."""
        return [
            self._each_batch(
                route_files(workbooks, self._registry), "audit", self._audit
            )
        ]

    def _audit(self, batch_df: DataFrame, batch_id: int) -> None:
        files = self._hold(batch_df)
        latest_files = get_latest_file_per_slot(files.select(*FILE_COLUMNS, "slot"))
        active_files = self.active.read(touching=files)
        newer_files = stage(
            filter_newer_versions(
                latest_files, active_files, SLOT_KEYS, ["arrived_at", "file_id"]
            )
        )
        changed_runs = newer_files.select(RUN_KEY).distinct()
        activated_files = files.join(newer_files, "file_id", "semi").dropDuplicates(
            ["file_id"]
        )
        stored_contents = lookup_join(
            self._contents.read(touching=newer_files), changed_runs, RUN_KEY, "semi"
        )
        unchanged_contents = stored_contents.join(
            newer_files, SLOT_KEYS, "anti"
        ).withColumn("is_new", F.lit(False))
        new_contents = activated_files.select(
            *stored_contents.columns, F.lit(True).alias("is_new")
        )
        files_to_audit = stage(unchanged_contents.unionByName(new_contents))
        audit = audit_sheets(Workbooks(files_to_audit), self._registry, self._tolerance)
        run_concurrently(
            self._spark,
            lambda: self._contents.replace(files_to_audit.where("is_new")),
            lambda: self.results.replace(audit.results, cleared=changed_runs),
            lambda: self.errors.replace(audit.errors, cleared=changed_runs),
            lambda: self.unrecognized.replace(files.where(F.col("slot").isNull())),
        )
        # Write this last so a retried batch selects the same files as newer.
        self.active.replace(newer_files)
