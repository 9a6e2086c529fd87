"""Audit the typed feeds: the invoice line and ledger entry tables."""

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.model import AGREEMENT_KEY, INVOICE_KEY, RESULT_COLUMNS, TOLERANCE
from paytally.operators import matching
from paytally.operators.skew import lookup_join
from paytally.plans.concurrency import run_concurrently
from paytally.sources.workspace import stage


class FeedAudit:
    """Views of one audit. Only invoices with usable rows in both feeds are audited."""

    def __init__(
        self, lines: DataFrame, ledger: DataFrame, tolerance: Decimal = TOLERANCE
    ) -> None:
        self.lines = matching.filter_usable_lines(lines)
        self.ledger = matching.filter_usable_entries(ledger)
        self.tolerance = tolerance

    @cached_property
    def matched(self) -> DataFrame:
        """The classified rows of all invoices, including those present in only one feed.

        A job that groups by invoice or joins ``calendar`` drops the one-sided invoices as part of
        that step, so it can save a join by using this instead of ``results``.
        """
        totals = matching.aggregate_by_employee(self.lines)
        return matching.match_and_classify(
            totals, self.ledger, tolerance=self.tolerance
        )

    @cached_property
    def results(self) -> DataFrame:
        """One classified row per ledger row, plus one per employee found only on the invoice."""
        matched, invoices = run_concurrently(
            self.lines.sparkSession, lambda: self.matched, lambda: self._invoices
        )
        # Anti-joining the few one-sided invoices is far more likely to broadcast than semi-joining the rest.
        one_sided = invoices.where(~F.col("audited"))
        return lookup_join(matched, one_sided, INVOICE_KEY, "anti").select(
            RESULT_COLUMNS
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per account across all invoices. Cheaper than grouping ``matched`` by account."""
        return matching.classify_accounts(self._deductions, self.tolerance)

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per audited invoice, numbered chronologically per employer and supplier.

        ``audit_no`` starts at 1, and ``next_ciclo`` is null for the latest audit. Months without an
        audit are skipped.
        """
        agreement_window = Window.partitionBy(AGREEMENT_KEY).orderBy("ciclo")
        return self._invoices.where("audited").select(
            *INVOICE_KEY,
            F.row_number().over(agreement_window).alias("audit_no"),
            F.lead("ciclo").over(agreement_window).alias("next_ciclo"),
        )

    @cached_property
    def _deductions(self) -> DataFrame:
        return matching.union_deductions(self.lines, self.ledger)

    @cached_property
    def _invoices(self) -> DataFrame:
        in_both_feeds = (F.max("billed") != F.min("billed")).alias("audited")
        return stage(self._deductions.groupBy(INVOICE_KEY).agg(in_both_feeds))


def reconcile(
    lines: DataFrame, ledger: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Match invoiced to expected deductions per employee and classify each difference."""
    return FeedAudit(lines, ledger, tolerance).results
