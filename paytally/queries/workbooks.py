"""Queries over the binary content of uploaded xlsx files."""

from collections.abc import Collection
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import file_checks
from paytally.plans import delivery
from paytally.plans.backfill import Backfill
from paytally.plans.sheet_audit import (
    SheetAudit,
    audit_sheets,
    read_active_invoices,
    read_active_ledgers,
)
from paytally.queries.inputs import RUN_DATE, load_workbooks
from paytally.settings import read_settings
from paytally.sources.folders import archive_workbooks, read_folder
from paytally.sources.sheets import explode_non_empty_cells, find_unreadable_files
from paytally.sources.tables import read_registry, write_table
from paytally.sources.workspace import new_temp_path, temporary_stages

EXAMPLE_SETTINGS = str(Path(__file__).with_name("example_settings.json"))


def audit_workbooks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the monthly audit's results, summary, divergences and errors; return the results."""
    with temporary_stages(spark):
        audit = _audit(spark, data_dir)
        return delivery.write_audit_outputs(
            audit, new_temp_path(spark, "audit"), run_date
        ).results


def audit_with_settings(
    spark: SparkSession,
    data_dir: str,
    settings_file: str = EXAMPLE_SETTINGS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the monthly audit with supplier, ledger and tolerance overrides from a JSON file."""
    settings = read_settings(settings_file, read_registry(spark, data_dir))
    with temporary_stages(spark):
        audit = audit_sheets(
            load_workbooks(spark, data_dir), settings.registry, settings.tolerance
        )
        return delivery.write_audit_outputs(
            audit, new_temp_path(spark, "audit"), run_date
        ).results


def audit_folder(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive the workbooks as files, audit that folder, and return the analyst's summary."""
    uploads_dir = _archive(spark, data_dir)
    output_dir = new_temp_path(spark, "audit")
    registry = read_registry(spark, data_dir)
    return delivery.audit_folder(
        spark, uploads_dir, output_dir, run_date, registry=registry
    ).summary


def audit_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sorted, formatted report per run of employees with mismatched deductions."""
    return delivery.write_divergence_report(
        _audit(spark, data_dir), new_temp_path(spark, "report")
    )


def audit_workbook_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the errors for suppliers whose workbooks could not be audited."""
    return write_table(
        _audit(spark, data_dir).errors, new_temp_path(spark, "errors")
    ).drop("row_idx")


def export_workbooks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export each run's results to an Excel file for archiving, and read the files back."""
    export_dir = new_temp_path(spark, "export")
    with temporary_stages(spark):
        delivery.export_workbooks(_audit(spark, data_dir), export_dir, run_date)
    return delivery.read_exported_workbooks(spark, export_dir)


def audit_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a backfill of all months, and return each run's outcome.

    The first attempt stops in the worst case: its last month is written but not yet checkpointed.
    """
    backfill_args = (
        spark,
        load_workbooks(spark, data_dir),
        new_temp_path(spark, "backfill"),
    )
    registry = read_registry(spark, data_dir)
    initial_backfill = Backfill(*backfill_args, registry)
    stop_after = len(initial_backfill.pending_months()) // 2 + 1
    for months_written, _ in enumerate(initial_backfill.steps(), start=1):
        if months_written == stop_after:
            break
    resumed_backfill = Backfill(*backfill_args, registry)
    resumed_backfill.run()
    return resumed_backfill.outcomes()


def read_invoice_workbooks(
    spark: SparkSession, data_dir: str, suppliers: Collection[str] | None = None
) -> DataFrame:
    """Return employee totals per active invoice, and write rejected files with the reason."""
    registry = read_registry(spark, data_dir)
    parse_result = read_active_invoices(
        load_workbooks(spark, data_dir), registry, suppliers
    )
    write_table(parse_result.rejected, new_temp_path(spark, "rejected"))
    return parse_result.accepted_rows


def invoice_bradesco_dental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee totals from Bradesco dental invoices, without decoding other files."""
    return read_invoice_workbooks(spark, data_dir, ["Bradesco Dental"])


def invoice_bradesco_saude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee totals from Bradesco health invoices, without decoding other files."""
    return read_invoice_workbooks(spark, data_dir, ["Bradesco Saude"])


def invoice_unimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee totals from Unimed invoices, without decoding other files."""
    return read_invoice_workbooks(spark, data_dir, ["Unimed"])


def read_ledger_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected amounts per active ledger, and write rejected blocks with the reason."""
    registry = read_registry(spark, data_dir)
    parse_result = read_active_ledgers(load_workbooks(spark, data_dir), registry)
    write_table(parse_result.rejected, new_temp_path(spark, "rejected"))
    return parse_result.rows


def scan_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the workbooks as files, and list the folder with each file's size and digest."""
    files = file_checks.compute_file_fingerprints(
        read_folder(spark, _archive(spark, data_dir))
    )
    return files.withColumn("arrived_at", F.date_trunc("second", "arrived_at"))


def scan_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sheets in the ``sheet_rows`` schema, and record unreadable files separately."""
    sheets = load_workbooks(spark, data_dir).open_all()
    write_table(find_unreadable_files(sheets), new_temp_path(spark, "unreadable"))
    return sheets.rows


def scan_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, non-empty cells of all readable workbooks, with cached formula values."""
    return explode_non_empty_cells(scan_sheet_rows(spark, data_dir))


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte-identical duplicates of earlier uploads, such as last month's invoice."""
    return file_checks.find_duplicate_workbooks(load_workbooks(spark, data_dir).table)


def _audit(spark: SparkSession, data_dir: str) -> SheetAudit:
    return audit_sheets(load_workbooks(spark, data_dir), read_registry(spark, data_dir))


def _archive(spark: SparkSession, data_dir: str) -> str:
    uploads_dir = new_temp_path(spark, "uploads")
    archive_workbooks(load_workbooks(spark, data_dir).table, uploads_dir)
    return uploads_dir
