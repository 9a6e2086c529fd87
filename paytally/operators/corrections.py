"""Apply the latest invoice resends and ledger corrections, and measure their effect on the audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import is_divergent, total
from paytally.model import ACCOUNT_KEY, EXPECTED_AMOUNT_COLUMNS, INVOICE_KEY
from paytally.operators.skew import lookup_join


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the ``sent_at`` and ``resend_id`` of each invoice's latest line, even if it is unusable."""
    latest = F.max(F.struct("sent_at", "resend_id")).alias("latest")
    return resends.groupBy(INVOICE_KEY).agg(latest).select(*INVOICE_KEY, "latest.*")


def get_latest_resend_lines(resends: DataFrame, latest_resends: DataFrame) -> DataFrame:
    """Return the lines that belong to each invoice's latest resend."""
    join_keys = [*INVOICE_KEY, "resend_id"]
    return lookup_join(resends, latest_resends.select(join_keys), join_keys, "semi")


def replace_invoices(lines: DataFrame, resends: DataFrame) -> DataFrame:
    """Replace all lines of each resent invoice with those of its latest resend."""
    latest_resends = get_latest_resends(resends)
    unchanged = lookup_join(
        lines, latest_resends.select(INVOICE_KEY), INVOICE_KEY, "anti"
    )
    return unchanged.unionByName(
        get_latest_resend_lines(resends, latest_resends).select(lines.columns)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each account's latest change as a ledger row with ``change_id`` and ``is_delete``."""
    posted_at = F.col("changed_at").alias("posted_at")
    latest = F.max(
        F.struct(posted_at, "change_id", "is_delete", "nome", *EXPECTED_AMOUNT_COLUMNS)
    )
    return (
        changes.groupBy(ACCOUNT_KEY)
        .agg(latest.alias("newest"))
        .select(*ACCOUNT_KEY, "newest.*")
    )


def apply_ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each account's latest change as an upsert or delete, replacing all its ledger rows."""
    latest_changes = get_latest_changes(changes)
    unchanged = lookup_join(
        ledger, latest_changes.select(ACCOUNT_KEY), ACCOUNT_KEY, "anti"
    )
    return unchanged.unionByName(
        latest_changes.where(~F.col("is_delete")).select(ledger.columns)
    )


def filter_newer_versions(
    incoming: DataFrame, applied: DataFrame, keys: list[str], version_columns: list[str]
) -> DataFrame:
    """Keep incoming rows whose key is new or whose version is later than the applied one."""
    applied_versions = applied.select(
        *keys, F.struct(*version_columns).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (
        F.struct(*version_columns) > F.col("applied")
    )
    return incoming.join(applied_versions, keys, "left").where(is_newer).drop("applied")


def compare_audits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the divergences resolved, left open or introduced between two audits, per invoice."""
    before = before.withColumn("after", F.lit(False))
    combined = before.unionByName(after.withColumn("after", F.lit(True)))
    divergent_before = is_divergent() & ~F.col("after")
    divergent_after = is_divergent() & F.col("after")
    accounts = combined.groupBy(ACCOUNT_KEY).agg(
        F.bool_or(divergent_before).alias("was"),
        F.bool_or(divergent_after).alias("is_now"),
        total(F.abs("diferenca"), where=divergent_before).alias("open_before"),
        total(F.abs("diferenca"), where=divergent_after).alias("open_after"),
    )

    def count_accounts(was_open: bool, is_open: bool) -> Column:
        return F.count_if((F.col("was") == was_open) & (F.col("is_now") == is_open))

    return accounts.groupBy(INVOICE_KEY).agg(
        count_accounts(True, False).alias("resolved"),
        count_accounts(True, True).alias("still_open"),
        count_accounts(False, True).alias("introduced"),
        total("open_before").alias("open_before"),
        total("open_after").alias("open_after"),
    )
