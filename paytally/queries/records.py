"""Queries that persist results or the ledger, update the stored table, and read it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.lifecycle import compute_divergence_periods
from paytally.plans import records
from paytally.plans.feed_audit import FeedAudit, reconcile
from paytally.queries.inputs import RUN_DATE, invoice_lines, ledger_entries
from paytally.sources.tables import read_table
from paytally.sources.workspace import new_temp_path

RERUN_DATE = date(2026, 5, 4)


def export_results(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rerun_date: date = RERUN_DATE,
) -> DataFrame:
    """Export all results by month and supplier, then re-audit and re-export the latest month."""
    lines = invoice_lines(spark, data_dir)
    ledger = ledger_entries(spark, data_dir)
    export = records.ResultExport(spark, new_temp_path(spark, "results"))
    audit = FeedAudit(lines, ledger)
    export.write(audit.results, run_date)
    is_latest_month = F.col("ciclo") == audit.calendar.agg(F.max("ciclo")).first()[0]
    export.write(
        reconcile(lines.where(is_latest_month), ledger.where(is_latest_month)),
        rerun_date,
    )
    return export.read()


def apply_resent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the results, then overwrite the results of each resent invoice."""
    ledger = ledger_entries(spark, data_dir)
    stored_results = records.StoredResults(spark, new_temp_path(spark, "results"))
    stored_results.load(reconcile(invoice_lines(spark, data_dir), ledger))
    stored_results.apply_resends(read_table(spark, data_dir, "invoice_resends"), ledger)
    return stored_results.read()


def merge_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger, then merge in the inserts, updates and deletes from HR."""
    ledger = records.StoredLedger(spark, new_temp_path(spark, "ledger"))
    ledger.load(ledger_entries(spark, data_dir))
    ledger.merge(read_table(spark, data_dir, "ledger_changes"))
    return ledger.read()


def recheck_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count divergences resolved, left open or introduced by resends and ledger corrections."""
    table_names = (
        "invoice_lines",
        "ledger_entries",
        "invoice_resends",
        "ledger_changes",
    )
    return records.recheck_after_corrections(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def divergence_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each divergence opened and whether a resend, correction or late rows closed it."""
    table_names = (
        "invoice_lines",
        "invoice_resends",
        "ledger_entries",
        "ledger_changes",
    )
    return compute_divergence_periods(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
