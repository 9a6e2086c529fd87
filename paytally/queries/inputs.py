"""Load the library's inputs from a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally.operators.routing import route_files
from paytally.plans.feed_audit import FeedAudit
from paytally.sources.sheets import CellTables, Workbooks
from paytally.sources.tables import FILE_COLUMNS, read_table
from paytally.suppliers import Registry

# Fixed default run date, so that query results are reproducible.
RUN_DATE = date(2026, 4, 2)


def load_routed_uploads(
    spark: SparkSession, data_dir: str, registry: Registry
) -> DataFrame:
    """Return one row per file in the upload notifications, with its assigned slot."""
    files = read_table(spark, data_dir, "uploads").select(FILE_COLUMNS).distinct()
    return route_files(files, registry)


def load_cell_tables(spark: SparkSession, data_dir: str) -> CellTables:
    """Load the sheets that are already parsed into cells."""
    uploads = read_table(spark, data_dir, "uploads")
    return CellTables(uploads, read_table(spark, data_dir, "sheet_rows"))


def load_workbooks(spark: SparkSession, data_dir: str) -> Workbooks:
    """Load the sheets that are stored as raw xlsx bytes."""
    return Workbooks(read_table(spark, data_dir, "workbooks"))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed feed of invoice lines as originally sent."""
    return read_table(spark, data_dir, "invoice_lines")


def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed feed of ledger entries as originally posted."""
    return read_table(spark, data_dir, "ledger_entries")


def build_feed_audit(spark: SparkSession, data_dir: str) -> FeedAudit:
    """Build the audit of the typed invoice and ledger feeds."""
    return FeedAudit(invoice_lines(spark, data_dir), ledger_entries(spark, data_dir))
