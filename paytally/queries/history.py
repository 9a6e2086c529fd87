"""Month-over-month queries on the audit of the typed feeds."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import history
from paytally.operators.matching import filter_usable_entries, filter_usable_lines
from paytally.queries.feeds import totals_per_employee
from paytally.queries.inputs import build_feed_audit, invoice_lines, ledger_entries


def divergence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find divergences that persist across consecutive audits for an employee and supplier."""
    audit = build_feed_audit(spark, data_dir)
    return history.find_divergence_streaks(audit.matched, audit.calendar)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee status transitions between consecutive audits, per supplier."""
    audit = build_feed_audit(spark, data_dir)
    return history.count_status_transitions(audit.accounts, audit.calendar)


def offsetting_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find divergences that are reversed in the next audit."""
    audit = build_feed_audit(spark, data_dir)
    return history.find_offsetting_differences(audit.accounts, audit.calendar)


def tolerated_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences that are within tolerance each month but exceed it cumulatively."""
    return history.find_cumulative_drift(build_feed_audit(spark, data_dir).results)


def invoice_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in deductions between consecutive invoices by cause."""
    return history.compute_invoice_variance(totals_per_employee(spark, data_dir))


def billed_after_leaving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find former employees who are still billed by a supplier, with the cumulative cost."""
    ledger = filter_usable_entries(ledger_entries(spark, data_dir))
    return history.find_billed_after_leaving(
        totals_per_employee(spark, data_dir), ledger
    )


def price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each supplier changed an employer's prices, and by how much."""
    return history.detect_price_adjustments(
        filter_usable_lines(invoice_lines(spark, data_dir))
    )
