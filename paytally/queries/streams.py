"""Queries that replay full tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from paytally.model import ACCOUNT_KEY, EXPECTED_AMOUNT_COLUMNS
from paytally.operators.routing import SLOT_KEYS
from paytally.queries.inputs import invoice_lines, ledger_entries
from paytally.sources.tables import FILE_COLUMNS, read_registry, read_table
from paytally.sources.workspace import new_temp_path
from paytally.streaming.feeds import (
    DailyIntakeJob,
    DivergenceAlertsJob,
    InvoiceTotalsJob,
    LedgerMergeJob,
)
from paytally.streaming.replay import replay
from paytally.streaming.uploads import ActiveFilesJob, ReadyCyclesJob, WorkbookAuditJob


def stream_audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit workbooks as they arrive and return the results. Later files supersede earlier ones."""
    job = WorkbookAuditJob(
        spark, new_temp_path(spark, "live-audit"), read_registry(spark, data_dir)
    )
    replay(job.start, read_table(spark, data_dir, "workbooks"))
    return job.results.read()


def stream_active_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active file for each slot, updated incrementally from upload events."""
    job = ActiveFilesJob(
        spark, new_temp_path(spark, "active-files"), read_registry(spark, data_dir)
    )
    replay(job.start, read_table(spark, data_dir, "uploads").select(FILE_COLUMNS))
    return job.active.read().select(*SLOT_KEYS, "file_id", "file_name", "arrived_at")


def stream_ready_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each run once it has a ledger and an invoice: one row, with the time it became ready."""
    job = ReadyCyclesJob(
        spark, new_temp_path(spark, "ready-cycles"), read_registry(spark, data_dir)
    )
    replay(job.start, read_table(spark, data_dir, "uploads").select(FILE_COLUMNS))
    return job.ready.read()


def stream_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice totals per employee, updated incrementally as lines arrive."""
    job = InvoiceTotalsJob(spark, new_temp_path(spark, "invoice-totals"))
    replay(job.start, invoice_lines(spark, data_dir))
    return job.totals.read()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines by supplier and date sent, including late-arriving lines."""
    job = DailyIntakeJob(spark, new_temp_path(spark, "daily-intake"))
    replay(
        job.start,
        invoice_lines(spark, data_dir).select(*ACCOUNT_KEY, "desconto", "sent_at"),
    )
    return job.days.read()


def stream_divergence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain open after both feeds have been processed."""
    job = DivergenceAlertsJob(spark, new_temp_path(spark, "alerts"))
    lines = invoice_lines(spark, data_dir).select(*ACCOUNT_KEY, "desconto")
    replay(
        job.start,
        lines,
        ledger_entries(spark, data_dir).select(*ACCOUNT_KEY, *EXPECTED_AMOUNT_COLUMNS),
    )
    return job.alerts.read()


def stream_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after merging a change stream with out-of-order and duplicate events."""
    job = LedgerMergeJob(spark, new_temp_path(spark, "live-ledger"))
    job.ledger.load(ledger_entries(spark, data_dir))
    replay(job.start, read_table(spark, data_dir, "ledger_changes"))
    return job.ledger.read()
