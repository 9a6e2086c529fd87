"""Build the audit trail: when each divergence opened and what closed it.

The audit is not rerun for every timestamp. Each invoice line and ledger row has a validity
interval, from its arrival until a resend or correction supersedes it. An account's state is derived
from its own intervals alone, and a small per-invoice table determines when its invoice is audited.
Times are in microseconds, and intervals are half-open: ``[since, until)``.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.functions.money import (
    coalesce_zero,
    signed_difference,
    total,
    is_within_tolerance,
)
from paytally.model import ACCOUNT_KEY, INVOICE_KEY, TOLERANCE, TOTAL
from paytally.operators.matching import (
    has_employee_id,
    filter_usable_entries,
    filter_usable_lines,
)
from paytally.operators.skew import condense_crowded, lookup_join, repartition_by_keys
from paytally.plans.concurrency import run_concurrently
from paytally.sources.workspace import stage

_NEVER = 2**63 - 1
# Event kinds that change an account's state.
_LINE, _ENTRY, _CORRECTION = range(3)


def compute_divergence_periods(
    lines: DataFrame,
    resends: DataFrame,
    ledger: DataFrame,
    changes: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return one row per account and continuous divergence period, using point-in-time data.

    ``disputed`` is the total absolute difference at ``opened_at``. ``closed_by`` is ``resend``,
    ``ledger_change`` or ``late_rows``. Both it and ``closed_at`` are null while the period is open.
    """
    versions, corrections = run_concurrently(
        lines.sparkSession,
        lambda: stage(_build_resend_versions(resends)),
        lambda: stage(_build_correction_versions(changes)),
    )
    invoice_events = _build_invoice_events(lines, resends, versions)
    ledger_events = _build_ledger_events(ledger, corrections)
    states = stage(
        _compute_account_states(
            invoice_events.unionByName(ledger_events, allowMissingColumns=True),
            tolerance,
        )
    )
    periods = _merge_intervals(_filter_divergent_intervals(states), _audited(states))
    periods = _add_disputed_amount(periods, _repeats(states), tolerance)

    causes = versions.unionByName(corrections, allowMissingColumns=True)
    causes = causes.groupBy(*INVOICE_KEY, F.col("since").alias("closed")).agg(
        F.when(F.count("resend_id") > 0, "resend")
        .otherwise("ledger_change")
        .alias("cause")
    )
    is_closed = F.col("closed") != _NEVER
    return lookup_join(periods, causes, [*INVOICE_KEY, "closed"], "left").select(
        *ACCOUNT_KEY,
        F.timestamp_micros("opened").alias("opened_at"),
        "disputed",
        F.timestamp_micros(F.when(is_closed, F.col("closed"))).alias("closed_at"),
        F.when(is_closed, F.coalesce("cause", F.lit("late_rows"))).alias("closed_by"),
    )


def _event_time_window(keys: list[str], *tiebreakers: str) -> WindowSpec:
    return Window.partitionBy(keys).orderBy("since", *tiebreakers)


def _add_validity_end(df: DataFrame, keys: list[str], *tiebreakers: str) -> DataFrame:
    return df.withColumn(
        "until", F.lead("since", 1, _NEVER).over(_event_time_window(keys, *tiebreakers))
    )


def _build_resend_versions(resends: DataFrame) -> DataFrame:
    arrival_time = F.unix_micros(F.max("sent_at")).alias("since")
    return _add_validity_end(
        resends.groupBy(*INVOICE_KEY, "resend_id").agg(arrival_time),
        INVOICE_KEY,
        "resend_id",
    )


def _build_correction_versions(changes: DataFrame) -> DataFrame:
    latest_change = F.max(
        F.struct("change_id", "is_delete", "desconto_esperado")
    ).alias("newest")
    deduplicated = changes.groupBy(
        *ACCOUNT_KEY, F.unix_micros("changed_at").alias("since")
    ).agg(latest_change)
    return _add_validity_end(
        deduplicated.select(*ACCOUNT_KEY, "since", "newest.*"), ACCOUNT_KEY
    )


def _add_original_validity(
    df: DataFrame, arrival_col: str, later_versions: DataFrame, keys: list[str]
) -> DataFrame:
    first_replacements = later_versions.groupBy(keys).agg(F.min("since").alias("until"))
    return lookup_join(df, first_replacements, keys, "left").withColumns(
        {
            "since": F.unix_micros(arrival_col),
            "until": F.coalesce("until", F.lit(_NEVER)),
        }
    )


def _build_invoice_events(
    lines: DataFrame, resends: DataFrame, versions: DataFrame
) -> DataFrame:
    """Emit each line's ``amount`` when it arrives, and a reversal when it is superseded."""
    total_amount = total("amount").alias("amount")

    def extract_amounts(df: DataFrame, delivery_col: str) -> DataFrame:
        keys = [*ACCOUNT_KEY, delivery_col]
        df = filter_usable_lines(df).select(*keys, F.col("desconto").alias("amount"))
        return condense_crowded(
            df, ACCOUNT_KEY, lambda skewed: skewed.groupBy(keys).agg(total_amount)
        )

    original = _add_original_validity(
        extract_amounts(lines, "sent_at"), "sent_at", versions, INVOICE_KEY
    )
    resent = lookup_join(
        extract_amounts(resends, "resend_id"), versions, [*INVOICE_KEY, "resend_id"]
    )
    intervals = original.unionByName(resent, allowMissingColumns=True).where(
        "since < until"
    )
    signed_amount = F.when(F.col("sign") > 0, F.col("amount")).otherwise(
        -F.col("amount")
    )
    return _steps(intervals).select(
        *ACCOUNT_KEY,
        "since",
        "until",
        F.lit(_LINE).alias("kind"),
        signed_amount.alias("amount"),
    )


def _build_ledger_events(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Emit events for posted ``rows`` and corrections. A delete has amount 0 and zero duration."""
    keys = [*ACCOUNT_KEY, "since", "kind", "amount"]
    row_count = F.count("*").alias("rows")
    posted = filter_usable_entries(ledger).select(
        *ACCOUNT_KEY,
        F.unix_micros("posted_at").alias("since"),
        F.lit(_ENTRY).alias("kind"),
        F.col("desconto_esperado").alias("amount"),
        F.lit(1).alias("rows"),
    )
    posted = condense_crowded(
        posted, ACCOUNT_KEY, lambda skewed: skewed.groupBy(keys).agg(row_count)
    )
    is_upsert = ~F.col("is_delete")
    corrected = corrections.where(has_employee_id()).select(
        *ACCOUNT_KEY,
        "since",
        F.when(is_upsert, F.col("until")).otherwise(F.col("since")).alias("until"),
        F.lit(_CORRECTION).alias("kind"),
        coalesce_zero(F.when(is_upsert, F.col("desconto_esperado"))).alias("amount"),
    )
    return posted.unionByName(corrected, allowMissingColumns=True).where(
        "since IS NOT NULL"
    )


def _steps(intervals: DataFrame) -> DataFrame:
    """Explode each interval into a start event (``sign`` 1) and, if it ends, an end event (-1)."""
    events = intervals.withColumn("sign", F.explode(F.lit([1, -1])))
    event_time = F.when(F.col("sign") > 0, F.col("since")).otherwise(F.col("until"))
    return events.withColumn("since", event_time).where(F.col("since") != _NEVER)


def _compute_account_states(events: DataFrame, tolerance: Decimal) -> DataFrame:
    """Compute each account's state between consecutive events, using one shuffle and one sort.

    Invoice lines are valid up to ``billed_until`` and ledger rows up to ``listed_until``. While an
    account diverges, ``balance`` is its invoiced total minus its single ledger row. Duplicate
    postings are not subtracted, since each is compared with the full total. They keep their
    ``amount`` and ``rows``.
    """
    running_window = _event_time_window(ACCOUNT_KEY)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def when_kind(kind: int, col_name: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(col_name))

    running_states = events.withColumns(
        {
            "next": F.lead("since", 1, _NEVER).over(running_window),
            "invoiced": F.sum(when_kind(_LINE, "amount")).over(running_window),
            "billed_until": F.max(when_kind(_LINE, "until")).over(running_window),
            "least": F.min(when_kind(_ENTRY, "amount")).over(running_window),
            "greatest": F.max(when_kind(_ENTRY, "amount")).over(running_window),
            "entries": F.sum("rows").over(full_window),
            "first_corrected": F.min(when_kind(_CORRECTION, "since")).over(full_window),
            "corrected": F.last(
                when_kind(_CORRECTION, "amount"), ignorenulls=True
            ).over(running_window),
            "corrected_until": F.max(when_kind(_CORRECTION, "until")).over(
                running_window
            ),
        }
    )
    invoiced = coalesce_zero("invoiced").cast(TOTAL)
    has_duplicates = coalesce_zero("entries") > 1

    def get_expected_amount(posted_col: Column | str) -> Column:
        return coalesce_zero(F.coalesce("corrected", posted_col)).cast(TOTAL)

    def exceeds_tolerance(posted_col: str) -> Column:
        return ~is_within_tolerance(
            signed_difference(invoiced, get_expected_amount(posted_col)), tolerance
        )

    is_divergent = exceeds_tolerance("least") | (
        has_duplicates & exceeds_tolerance("greatest")
    )
    balance = invoiced - get_expected_amount(F.when(~has_duplicates, F.col("least")))
    # The first correction supersedes all posted rows, including those that arrive after it.
    posted_until = F.when(
        F.col("least").isNotNull(), F.coalesce("first_corrected", F.lit(_NEVER))
    )
    is_duplicate = (
        (F.col("kind") == _ENTRY) & has_duplicates & F.col("corrected").isNull()
    )
    return running_states.where((F.col("since") < F.col("next")) | is_duplicate).select(
        *ACCOUNT_KEY,
        "since",
        F.col("next").alias("until"),
        "billed_until",
        F.coalesce("corrected_until", posted_until).alias("listed_until"),
        F.when(is_divergent, balance).alias("balance"),
        *(F.when(is_duplicate, F.col(name)).alias(name) for name in ("amount", "rows")),
    )


def _filter_divergent_intervals(states: DataFrame) -> DataFrame:
    """Return the intervals where an account's invoiced total diverges from any of its ledger rows."""
    divergent_states = states.where("balance IS NOT NULL AND since < until")
    return divergent_states.select(*ACCOUNT_KEY, "since", "until", "balance")


def _repeats(states: DataFrame) -> DataFrame:
    """Return the validity intervals of ledger rows for accounts posted more than once."""
    until = F.col("listed_until").alias("until")
    return states.where("rows IS NOT NULL").select(
        *ACCOUNT_KEY, "since", until, "amount", "rows"
    )


def _audited(states: DataFrame) -> DataFrame:
    """Return the intervals ``[begins, ends)`` in which an invoice has both lines and ledger rows."""
    side_intervals = (
        states.unpivot(
            [*INVOICE_KEY, "since"], ["billed_until", "listed_until"], "side", "until"
        )
        .where("since < until")
        .groupBy(
            *INVOICE_KEY, (F.col("side") == "billed_until").alias("billed"), "until"
        )
        .agg(F.min("since").alias("since"))
    )

    def is_active(side: Column) -> Column:
        return (
            F.sum(F.when(side, F.col("sign")).otherwise(0)).over(
                _event_time_window(INVOICE_KEY)
            )
            > 0
        )

    events = _steps(side_intervals).withColumn(
        "two_sided", is_active(F.col("billed")) & is_active(~F.col("billed"))
    )
    was_two_sided = F.lag("two_sided", 1, False).over(_event_time_window(INVOICE_KEY))
    transitions = events.withColumn("was", was_two_sided).where("two_sided != was")
    audited_intervals = _add_validity_end(transitions, INVOICE_KEY).where("two_sided")
    return audited_intervals.select(*INVOICE_KEY, "since", "until").toDF(
        *INVOICE_KEY, "begins", "ends"
    )


def _merge_intervals(divergent: DataFrame, audited: DataFrame) -> DataFrame:
    overlap = {
        "since": F.greatest("since", "begins"),
        "until": F.least("until", "ends"),
    }
    intervals = (
        lookup_join(divergent, audited, INVOICE_KEY)
        .withColumns(overlap)
        .where("since < until")
    )
    account_window = _event_time_window(ACCOUNT_KEY)
    boundary_flags = {
        "opens": ~F.lag("until").over(account_window).eqNullSafe(F.col("since")),
        "closes": ~F.lead("since").over(account_window).eqNullSafe(F.col("until")),
    }

    def get_opening_value(col_name: str) -> Column:
        return F.last(F.when(F.col("opens"), F.col(col_name)), ignorenulls=True).over(
            account_window
        )

    return (
        repartition_by_keys(intervals, *ACCOUNT_KEY)
        .withColumns(boundary_flags)
        .withColumns(
            {
                "opened": get_opening_value("since"),
                "balance": get_opening_value("balance"),
            }
        )
        .where("closes")
        .select(*ACCOUNT_KEY, "opened", F.col("until").alias("closed"), "balance")
    )


def _add_disputed_amount(
    periods: DataFrame, duplicates: DataFrame, tolerance: Decimal
) -> DataFrame:
    def abs_difference(amount: Column) -> Column:
        return F.abs(signed_difference(F.col("balance"), amount))

    difference = abs_difference(F.col("amount"))
    is_disputed = F.expr("since <= opened AND opened < until") & ~is_within_tolerance(
        difference, tolerance
    )
    # Fall back to the absolute balance when a divergent account has no disputed duplicate posting.
    disputed = F.coalesce(
        F.sum(F.when(is_disputed, difference * F.col("rows"))), abs_difference(F.lit(0))
    )
    # The periods are already partitioned by account, and the join and aggregation preserve that.
    return (
        periods.join(duplicates, ACCOUNT_KEY, "left")
        .groupBy(*ACCOUNT_KEY, "opened", "closed", "balance")
        .agg(disputed.cast(TOTAL).alias("disputed"))
    )
