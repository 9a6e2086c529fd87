"""Stored results and ledger tables, updated incrementally from reruns and corrections."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.dates import export_stamp
from paytally.model import (
    ACCOUNT_KEY,
    INVOICE_KEY,
    INVOICE_SCHEMA,
    RESULT_SCHEMA,
    TOLERANCE,
)
from paytally.operators import corrections
from paytally.operators.corrections import filter_newer_versions
from paytally.operators.skew import lookup_join
from paytally.plans.concurrency import run_concurrently
from paytally.plans.feed_audit import reconcile
from paytally.sources.stored import BUCKETS, StoredTable
from paytally.sources.tables import SCHEMAS, create_month_table
from paytally.sources.workspace import stage, temporary_stages


class ResultExport:
    """Result rows partitioned by month and supplier, so that each month can be rerun independently."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{RESULT_SCHEMA}, export_stamp string"
        self._table = StoredTable(
            spark, folder, schema, ["ciclo"], ["ciclo", "fornecedor"]
        )

    def write(
        self, results: DataFrame, run_date: date, months: Sequence[str] = ()
    ) -> None:
        """Fully overwrite every month present in the results, leaving other months unchanged.

        The given ``months`` are overwritten even if a rerun produced no results for them.
        """
        stamped = results.withColumn("export_stamp", F.lit(export_stamp(run_date)))
        self._table.replace(
            stamped,
            create_month_table(results.sparkSession, months) if months else None,
        )

    def read(self) -> DataFrame:
        """Return the exported rows, with the ``export_stamp`` of the run that wrote them."""
        return self._table.read()

    def publish(self, folder: str) -> None:
        """Write a snapshot of the current rows to a new folder, as plain Parquet for other tools."""
        self._table.publish(folder, self._table.partition_by)


class StoredResults:
    """The results of a feed audit, in which a resent invoice replaces the earlier one."""

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: Decimal = TOLERANCE
    ) -> None:
        self._spark, self._tolerance = spark, tolerance
        results_schema = f"{RESULT_SCHEMA}, resend_id bigint"
        applied_schema = f"{INVOICE_SCHEMA}, sent_at timestamp, resend_id bigint"
        self._results = StoredTable(
            spark, f"{folder}/results", results_schema, INVOICE_KEY
        )
        self._applied = StoredTable(
            spark, f"{folder}/applied", applied_schema, INVOICE_KEY
        )

    def load(self, results: DataFrame) -> None:
        """Load the results of the original invoices and clear the record of applied resends."""
        self._applied.clear()
        self._results.load(results.withColumn("resend_id", F.lit(None)))

    def apply_resends(self, resends: DataFrame, ledger: DataFrame) -> None:
        """Re-audit only the invoices that have a resend newer than the one already applied."""
        latest = corrections.get_latest_resends(resends)
        applied = self._applied.read()
        with temporary_stages(self._spark):
            pending = stage(
                filter_newer_versions(
                    latest, applied, INVOICE_KEY, ["sent_at", "resend_id"]
                )
            )
            lines, entries = run_concurrently(
                self._spark,
                lambda: stage(corrections.get_latest_resend_lines(resends, pending)),
                lambda: stage(
                    lookup_join(
                        ledger, pending.select(INVOICE_KEY), INVOICE_KEY, "semi"
                    )
                ),
            )
            results = lookup_join(
                reconcile(lines, entries, self._tolerance), pending, INVOICE_KEY
            )
            self._results.replace(results, cleared=pending)
            self._applied.replace(pending)

    def read(self) -> DataFrame:
        """Return the current results, with the ``resend_id`` that each invoice was audited from."""
        return self._results.read()


class StoredLedger:
    """A ledger table that merges corrections idempotently and in any order.

    Deletes are stored as tombstones so that an older change cannot restore the account. Each month
    is hashed by account into ``buckets``, and a merge reads only the affected buckets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = BUCKETS
    ) -> None:
        schema = f"{SCHEMAS['ledger_entries']}, change_id bigint, is_delete boolean"
        self._table = StoredTable(
            spark, folder, schema, ACCOUNT_KEY, ["ciclo"], ACCOUNT_KEY, buckets
        )

    def load(self, entries: DataFrame) -> None:
        """Initialize the table with the ledger entries as originally posted."""
        self._table.load(
            entries.withColumns({"change_id": F.lit(None), "is_delete": F.lit(False)})
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert each account's latest change, unless a newer one has already been applied."""
        # Parquet null-count statistics let this filter skip row groups with no changed rows.
        applied = self._table.read(touching=changes).where(
            F.col("change_id").isNotNull()
        )
        latest = corrections.get_latest_changes(changes)
        self._table.replace(
            filter_newer_versions(
                latest, applied, ACCOUNT_KEY, ["posted_at", "change_id"]
            )
        )

    def read(self) -> DataFrame:
        """Return the current ledger, with the ``change_id`` of each corrected row."""
        return self._table.read().where(~F.col("is_delete")).drop("is_delete")


def recheck_after_corrections(
    lines: DataFrame,
    ledger: DataFrame,
    resends: DataFrame,
    changes: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Compare audit results before and after corrections, for the affected invoices only."""
    affected_invoices = stage(
        resends.select(INVOICE_KEY).union(changes.select(INVOICE_KEY)).distinct()
    )
    amounts = lines.select(*ACCOUNT_KEY, "desconto", "custo")
    old_lines, old_ledger = run_concurrently(
        lines.sparkSession,
        lambda: stage(lookup_join(amounts, affected_invoices, INVOICE_KEY, "semi")),
        lambda: stage(lookup_join(ledger, affected_invoices, INVOICE_KEY, "semi")),
    )
    new_lines = corrections.replace_invoices(old_lines, resends)
    new_ledger = stage(corrections.apply_ledger_changes(old_ledger, changes))
    return corrections.compare_audits(
        reconcile(old_lines, old_ledger, tolerance),
        reconcile(new_lines, new_ledger, tolerance),
    )
