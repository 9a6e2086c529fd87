"""Data quality checks on the typed feeds and root cause analysis of divergences."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import feed_checks, identity
from paytally.plans import triage
from paytally.queries.inputs import build_feed_audit, invoice_lines, ledger_entries


def unaudited_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers the audit skips because the invoice or the ledger entries are missing."""
    ledger = ledger_entries(spark, data_dir)
    return feed_checks.find_unaudited_suppliers(invoice_lines(spark, data_dir), ledger)


def duplicate_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with multiple ledger entries for the same supplier and month."""
    ledger = ledger_entries(spark, data_dir)
    return feed_checks.find_duplicate_ledger_keys(
        invoice_lines(spark, data_dir), ledger
    )


def duplicate_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beneficiaries billed more than once on an invoice, with the cost of the duplicates."""
    return feed_checks.find_duplicate_lives(invoice_lines(spark, data_dir))


def ledger_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries whose deduction and cost do not add up to their price."""
    return feed_checks.check_ledger_arithmetic(ledger_entries(spark, data_dir))


def family_group_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families on an invoice that have no policyholder or more than one employee."""
    return feed_checks.find_invalid_families(invoice_lines(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose name has multiple spellings in the ledger."""
    return feed_checks.find_name_variants(ledger_entries(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced at over three times, or under a third of, their peer group's median."""
    return feed_checks.find_price_outliers(invoice_lines(spark, data_dir))


def explain_by_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beneficiaries whose invoice line alone accounts for an employee's overcharge."""
    audit = build_feed_audit(spark, data_dir)
    # An amount mismatch requires both sides, so there is no need to filter out one-sided invoices.
    return feed_checks.find_overcharge_lines(audit.matched, audit.lines)


def suggest_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely unbilled employee for each charge with an unknown ID."""
    # A candidate pair requires both sides, so there is no need to filter out one-sided invoices.
    return identity.suggest_id_matches(build_feed_audit(spark, data_dir).matched)


def linked_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the old, new and mistyped employee IDs under which the same family was billed."""
    return identity.find_linked_employee_ids(invoice_lines(spark, data_dir))


def divergence_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each divergent account by its most likely cause, combining the other checks."""
    return triage.classify_divergence_causes(build_feed_audit(spark, data_dir))
