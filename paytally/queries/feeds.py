"""Queries that audit the typed feeds and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import matching, reports, sketches
from paytally.queries.inputs import build_feed_audit, invoice_lines


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoiced and expected deductions for every employee and assign a status."""
    return build_feed_audit(spark, data_dir).results


def totals_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoiced total per employee and invoice, including dependants."""
    return matching.aggregate_by_employee(
        matching.filter_usable_lines(invoice_lines(spark, data_dir))
    )


def supplier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, totals and warning flags per supplier and run."""
    return reports.summarize_by_supplier(build_feed_audit(spark, data_dir).matched)


def clean_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited invoices that have no divergences."""
    return reports.filter_clean_suppliers(supplier_summary(spark, data_dir))


def divergence_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every divergent row for review, numbered per invoice in employee ID order."""
    return reports.build_divergence_detail(reconcile(spark, data_dir))


def top_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest divergences in each run."""
    return reports.get_top_divergences(reconcile(spark, data_dir))


def reconcile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where the invoiced employer cost diverges from the expected cost."""
    return reports.find_cost_divergences(reconcile(spark, data_dir))


def match_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize employee presence (ledger, invoice or both) per month, supplier and status."""
    return reports.summarize_match_presence(reconcile(spark, data_dir))


def employee_net_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net difference payroll must settle per employee and month, across all suppliers."""
    return reports.compute_employee_net_difference(reconcile(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the audit totals to five aggregation levels for dashboards."""
    return reports.build_summary_rollup(reconcile(spark, data_dir))


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare divergence counts and absorbed amounts across alternative tolerances."""
    return reports.sweep_tolerances(reconcile(spark, data_dir))


def approx_covered_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people each supplier covers, per month and overall."""
    return sketches.estimate_covered_lives(
        matching.filter_usable_lines(invoice_lines(spark, data_dir))
    )


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of divergence size per supplier and month."""
    return sketches.estimate_difference_quantiles(reconcile(spark, data_dir))


def frequent_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that occur in at least one percent of a supplier's divergences."""
    return sketches.find_frequent_differences(reconcile(spark, data_dir))
