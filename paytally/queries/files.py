"""File routing and run readiness queries over the upload notifications."""

from pyspark.sql import DataFrame, SparkSession

from paytally.model import RUN_KEY
from paytally.operators import file_checks, routing
from paytally.queries.inputs import load_routed_uploads
from paytally.sources.tables import read_registry, read_table


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file with the slot resolved from its name: the ledger, a supplier, or none."""
    routed = load_routed_uploads(spark, data_dir, read_registry(spark, data_dir))
    return routed.select("file_id", *RUN_KEY, "file_name", "slot")


def latest_file_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's active ledger and invoices, with the number of files each superseded."""
    routed = load_routed_uploads(spark, data_dir, read_registry(spark, data_dir))
    return routing.get_latest_file_per_slot(routed).select(
        *routing.SLOT_KEYS,
        "file_id",
        "file_name",
        "arrived_at",
        "replaced",
        "first_arrived_at"
    )


def unrecognized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that must be renamed before they can be audited."""
    registry = read_registry(spark, data_dir)
    return routing.find_unrecognized_files(
        load_routed_uploads(spark, data_dir, registry), registry
    )


def cycle_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run has a ledger and an invoice, and which supplier invoices are missing."""
    registry = read_registry(spark, data_dir)
    return routing.check_cycle_readiness(
        load_routed_uploads(spark, data_dir, registry), registry
    )


def supplier_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files and employers of each registered supplier."""
    routed = load_routed_uploads(spark, data_dir, read_registry(spark, data_dir))
    return routing.build_supplier_catalog(
        routed, read_table(spark, data_dir, "supplier_specs")
    )


def ledger_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the month in each ledger's file name matches the month of its run."""
    return file_checks.check_ledger_months(latest_file_per_slot(spark, data_dir))
