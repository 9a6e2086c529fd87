"""Resumable backfill that audits multiple months into stored tables."""

from collections.abc import Iterator
from decimal import Decimal
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.money import is_divergent, total
from paytally.model import RESULT_SCHEMA, RUN_KEY, TOLERANCE
from paytally.operators import routing
from paytally.operators.problems import ERROR_SCHEMA
from paytally.plans.concurrency import run_concurrently
from paytally.plans.sheet_audit import audit_sheets
from paytally.sources.sheets import SheetSource
from paytally.sources.stored import StoredTable
from paytally.sources.tables import create_month_table
from paytally.sources.workspace import find_paths, resolve_hadoop_path, temporary_stages
from paytally.suppliers import BUILT_IN, Registry


class Backfill:
    """A backfill of ``source`` that stores its tables and progress markers in ``folder``.

    A month is marked as finished only after its results and errors are written. Anything an
    interrupted job wrote without a completion marker is overwritten by the next job.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: SheetSource,
        folder: str,
        registry: Registry = BUILT_IN,
        tolerance: Decimal = TOLERANCE,
    ) -> None:
        self._spark, self._source = spark, source
        self._registry = registry
        self._tolerance = tolerance
        self._record = f"{folder}/finished"
        self.results = StoredTable(
            spark, f"{folder}/results", RESULT_SCHEMA, ["ciclo"], ["ciclo"]
        )
        self.errors = StoredTable(
            spark, f"{folder}/errors", ERROR_SCHEMA, ["ciclo"], ["ciclo"]
        )

    def finished_months(self) -> set[str]:
        """Return the months that have a completion marker."""
        markers = find_paths(self._spark, self._record, "ciclo=*")
        return {unquote(marker.removeprefix("ciclo=")) for marker in markers}

    def pending_months(self) -> list[str]:
        """Return the source's unfinished months, oldest first."""
        months = {
            row.ciclo for row in self._source.files.select("ciclo").distinct().collect()
        }
        return sorted(months - self.finished_months())

    def run(self, months_per_pass: int = 1) -> list[str]:
        """Audit all pending months and return them."""
        return list(self.steps(months_per_pass))

    def steps(self, months_per_pass: int = 1) -> Iterator[str]:
        """Audit the pending months, yielding each once it is written but not yet marked finished.

        The caller can inspect the month and break out of the loop to leave it pending. A larger
        ``months_per_pass`` means fewer jobs, but more work lost on interruption.
        """
        pending = self.pending_months()
        for start in range(0, len(pending), months_per_pass):
            months = pending[start : start + months_per_pass]
            self._store(months)
            for month in months:
                yield month
                self._record_finished(month)

    def _record_finished(self, month: str) -> None:
        file_system, marker_path = resolve_hadoop_path(
            self._spark, f"{self._record}/ciclo={quote(month, '')}"
        )
        file_system.createNewFile(marker_path)

    def _store(self, months: list[str]) -> None:
        months_to_overwrite = create_month_table(self._spark, months)
        source = self._source.where(F.col("ciclo").isin(months))
        with temporary_stages(self._spark):
            audit = audit_sheets(source, self._registry, self._tolerance)
            run_concurrently(
                self._spark,
                lambda: self.results.replace(audit.results, months_to_overwrite),
                lambda: self.errors.replace(audit.errors, months_to_overwrite),
            )

    def outcomes(self) -> DataFrame:
        """Return the outcome and metrics of each run in the source, based on the stored tables."""
        routed = routing.route_files(self._source.files, self._registry)
        result_stats = (
            self.results.read()
            .groupBy(RUN_KEY)
            .agg(
                F.count_distinct("fornecedor").alias("suppliers_ok"),
                F.count("*").alias("result_rows"),
                F.count_if(is_divergent()).alias("qtd_div"),
                total("diferenca").alias("diferenca"),
            )
        )
        error_counts = (
            self.errors.read()
            .groupBy(RUN_KEY)
            .agg(F.count("*").alias("suppliers_failed"))
        )
        outcome = (
            F.when(~F.col("ready"), "not_ready")
            .when(F.col("suppliers_ok").isNull(), "failed")
            .when(F.col("suppliers_failed").isNotNull(), "partial")
            .otherwise("complete")
        )
        metric_columns = (
            "suppliers_ok",
            "suppliers_failed",
            "result_rows",
            "qtd_div",
            "diferenca",
        )
        return (
            routing.check_cycle_readiness(routed, self._registry)
            .join(result_stats, RUN_KEY, "left")
            .join(error_counts, RUN_KEY, "left")
            .select(*RUN_KEY, outcome.alias("outcome"), *metric_columns)
            .fillna(0, metric_columns)
        )
