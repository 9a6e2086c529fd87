"""Assign a probable cause to every divergence, so that analysts can review them by category."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import is_divergent, total, is_within_tolerance
from paytally.model import (
    ACCOUNT_KEY,
    STATUS_AMOUNT_MISMATCH,
    EMPLOYEE_KEY,
    INVOICE_KEY,
)
from paytally.operators import feed_checks, history, identity
from paytally.operators.matching import aggregate_by_employee
from paytally.operators.skew import lookup_join
from paytally.plans.concurrency import run_concurrently
from paytally.plans.feed_audit import FeedAudit
from paytally.sources.workspace import stage

UNEXPLAINED = "unexplained"


def classify_divergence_causes(audit: FeedAudit) -> DataFrame:
    """Return each divergent account with its outstanding ``diferenca`` and first matching ``cause``."""
    results = stage(audit.results)
    divergent_accounts = stage(
        results.groupBy(ACCOUNT_KEY)
        .agg(
            total("diferenca", where=is_divergent()).alias("diferenca"),
            F.count("*").alias("rows"),
            F.bool_or(is_divergent()).alias("diverges"),
            F.bool_or(F.col("status") == STATUS_AMOUNT_MISMATCH).alias("on_both_sides"),
        )
        .where("diverges")
    )
    single_row_accounts = divergent_accounts.where(F.col("rows") == 1)
    lines = stage(lookup_join(audit.lines, single_row_accounts, ACCOUNT_KEY, "semi"))
    overcharge_lines, linked_ids = run_concurrently(
        results.sparkSession,
        lambda: feed_checks.find_overcharge_lines(
            results.where(is_divergent()), lines, audit.tolerance
        ),
        lambda: identity.find_linked_employee_ids(audit.lines),
    )
    duplicates = feed_checks.find_duplicate_lives(lines).groupBy(ACCOUNT_KEY)
    with_duplicates = single_row_accounts.join(
        duplicates.agg(total("extra_desconto").alias("extra")), ACCOUNT_KEY
    )
    offsetting_pairs = history.find_offsetting_differences(
        audit.accounts, audit.calendar, audit.tolerance
    )
    return _assign_first_matching_cause(
        divergent_accounts,
        listed_twice=divergent_accounts.where(F.col("rows") > 1),
        billed_twice=with_duplicates.where(
            is_within_tolerance(F.expr("diferenca - extra"), audit.tolerance)
        ),
        other_id=_find_linked_id_offsets(divergent_accounts, linked_ids),
        left_the_employer=history.find_billed_after_leaving(
            aggregate_by_employee(lines), audit.ledger
        ),
        timing=offsetting_pairs.withColumn(
            "ciclo", F.explode(F.array("ciclo", "next_ciclo"))
        ),
        outdated_price=history.find_stale_expected_amounts(results),
        unlisted_person=overcharge_lines,
    )


def _find_linked_id_offsets(accounts: DataFrame, linked_ids: DataFrame) -> DataFrame:
    """Find one-sided accounts where a linked ID has an opposite-sign difference on the same invoice."""
    join_keys = [*INVOICE_KEY, "group_id", "direction"]
    linked_accounts = accounts.join(linked_ids, EMPLOYEE_KEY).withColumn(
        "direction", F.signum("diferenca")
    )
    opposite = linked_accounts.where("direction != 0").withColumn(
        "direction", -F.col("direction")
    )
    one_sided = linked_accounts.where("rows = 1 AND NOT on_both_sides")
    return lookup_join(
        one_sided, opposite.select(join_keys).distinct(), join_keys, "semi"
    )


def _assign_first_matching_cause(accounts: DataFrame, **causes: DataFrame) -> DataFrame:
    """Label each account with the first cause, in keyword order, whose DataFrame contains it."""
    ranked = (
        matches.select(*ACCOUNT_KEY, F.lit(rank).alias("rank"))
        for rank, matches in enumerate(causes.values())
    )
    first_match = (
        reduce(DataFrame.union, ranked)
        .groupBy(ACCOUNT_KEY)
        .agg(F.min("rank").alias("rank"))
    )
    cause = F.coalesce(F.get(F.lit(list(causes)), "rank"), F.lit(UNEXPLAINED))
    return accounts.join(first_match, ACCOUNT_KEY, "left").select(
        *ACCOUNT_KEY, "diferenca", cause.alias("cause")
    )
