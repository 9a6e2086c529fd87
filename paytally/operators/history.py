"""Month-over-month analysis of employees and invoices.

Rows are first aggregated to one per account, so each window partition has one row per month. The
``calendar`` DataFrame lists the audited invoices with ``audit_no`` and ``next_ciclo``; joining to
it also filters out invoices that were not audited.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.functions.money import (
    is_divergent,
    coalesce_zero,
    total,
    is_within_tolerance,
)
from paytally.model import (
    ACCOUNT_KEY,
    AGREEMENT_KEY,
    STATUS_AMOUNT_MISMATCH,
    EMPLOYEE_KEY,
    ENROLMENT_KEY,
    INVOICE_KEY,
    RUN_KEY,
    TOLERANCE,
    TOTAL,
)
from paytally.operators.skew import lookup_join

ABSENT = "absent"
REPEATED = "repeated"


def monthly_window(keys: list[str] = ENROLMENT_KEY) -> WindowSpec:
    """Return a window ordered by month and partitioned by ``keys`` (default: the enrolment key)."""
    return Window.partitionBy(keys).orderBy("ciclo")


def in_next_audit() -> Column:
    """Return whether the employee also has a row in the next audit."""
    return F.lead("audit_no").over(monthly_window()).eqNullSafe(F.col("audit_no") + 1)


def in_previous_audit() -> Column:
    """Return whether the employee also has a row in the previous audit."""
    return F.lag("audit_no").over(monthly_window()).eqNullSafe(F.col("audit_no") - 1)


def streak_id() -> Column:
    """Return a gaps-and-islands id shared by an employee's rows in consecutive audits."""
    return F.col("audit_no") - F.row_number().over(monthly_window())


def find_divergence_streaks(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive audits in which the same employee has a divergence."""
    accounts = (
        results.where(is_divergent())
        .groupBy(ACCOUNT_KEY)
        .agg(total("diferenca").alias("diferenca"))
    )
    return (
        lookup_join(accounts, calendar, INVOICE_KEY)
        .withColumn("streak", streak_id())
        .groupBy(*ENROLMENT_KEY, "streak")
        .agg(
            F.min("ciclo").alias("first_ciclo"),
            F.max("ciclo").alias("last_ciclo"),
            F.count("*").alias("months"),
            total("diferenca").alias("diferenca"),
            F.bool_or(F.col("next_ciclo").isNull()).alias("still_open"),
        )
        .where(F.col("months") >= 2)
        .drop("streak")
    )


def count_status_transitions(accounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count employee status transitions between consecutive audits, per supplier."""
    state = F.coalesce("status", F.lit(REPEATED)).alias("state")
    states = lookup_join(accounts.select(*ACCOUNT_KEY, state), calendar, INVOICE_KEY)

    def build_transition(from_state: Column, to_state: Column) -> Column:
        return F.struct(from_state.alias("from_state"), to_state.alias("to_state"))

    next_state = F.when(
        in_next_audit(), F.lead("state").over(monthly_window())
    ).otherwise(ABSENT)
    outgoing = F.when(
        F.col("next_ciclo").isNotNull(), build_transition(F.col("state"), next_state)
    )
    is_new = (F.col("audit_no") > 1) & ~in_previous_audit()
    incoming = F.when(is_new, build_transition(F.lit(ABSENT), F.col("state")))
    from_state_window = Window.partitionBy("fornecedor", "from_state")
    return (
        states.select(
            "fornecedor", F.array_compact(F.array(outgoing, incoming)).alias("made")
        )
        .select("fornecedor", F.inline("made"))
        .groupBy("fornecedor", "from_state", "to_state")
        .agg(F.count("*").alias("moves"))
        .withColumn("share", F.col("moves") / F.sum("moves").over(from_state_window))
    )


def find_offsetting_differences(
    accounts: DataFrame, calendar: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Find divergences reversed in the next audit, which suggest timing differences, not errors."""
    next_difference = F.when(
        in_next_audit(), F.lead("diferenca").over(monthly_window())
    )
    return (
        lookup_join(accounts.where(is_divergent()), calendar, INVOICE_KEY)
        .select(
            *ACCOUNT_KEY,
            "next_ciclo",
            "diferenca",
            next_difference.alias("next_diferenca"),
        )
        .withColumn(
            "residue", (F.col("diferenca") + F.col("next_diferenca")).cast(TOTAL)
        )
        .where(is_within_tolerance("residue", tolerance))
    )


def find_stale_expected_amounts(results: DataFrame) -> DataFrame:
    """Find mismatched accounts that were previously OK with the same lives and expected deduction.

    This indicates that the supplier's price changed but the ledger was not updated.
    """
    partition_keys = [*ENROLMENT_KEY, "desconto_esperado", "qtd_vidas"]
    was_ok = F.bool_or(~is_divergent()).over(monthly_window(partition_keys))
    return (
        results.select(*partition_keys, "ciclo", "status")
        .distinct()
        .withColumn("was_ok", was_ok)
        .where(F.col("was_ok") & (F.col("status") == STATUS_AMOUNT_MISMATCH))
        .select(ACCOUNT_KEY)
    )


def find_cumulative_drift(
    results: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Find employees whose monthly differences are within tolerance but cumulatively exceed it."""
    breach_month = F.when(~is_within_tolerance("so_far", tolerance), F.col("ciclo"))
    return (
        results.where(~is_divergent() & (F.col("diferenca") != 0))
        .groupBy(ACCOUNT_KEY)
        .agg(total("diferenca").alias("diferenca"))
        .withColumn("so_far", F.sum("diferenca").over(monthly_window()))
        .groupBy(ENROLMENT_KEY)
        .agg(
            total("diferenca").alias("drift"),
            F.count_if(F.col("diferenca") != 0).alias("months"),
            F.min(breach_month).alias("crossed_in"),
        )
        .where(~is_within_tolerance("drift", tolerance))
    )


def compute_invoice_variance(totals: DataFrame) -> DataFrame:
    """Split each invoice's change from the previous one into joiner, leaver, family and price effects.

    Only employees on both invoices are compared. Joiner and leaver amounts are the remainders of
    the two totals, which avoids a self-join across months.
    """
    employees = totals.select(
        *INVOICE_KEY,
        F.col("desconto_fatura").alias("now"),
        F.lag("desconto_fatura").over(monthly_window()).alias("then"),
        F.lag("ciclo").over(monthly_window()).alias("last_billed"),
        (F.lag("qtd_vidas").over(monthly_window()) == F.col("qtd_vidas")).alias(
            "same_family"
        ),
    )
    change = F.col("now") - F.col("then")
    cohorts = employees.groupBy(*INVOICE_KEY, "last_billed").agg(
        total("now").alias("now"),
        total("then").alias("then"),
        total(change, where=~F.col("same_family")).alias("family"),
        total(change, where=F.col("same_family")).alias("price"),
    )
    invoices = cohorts.groupBy(INVOICE_KEY).agg(
        total("now").alias("total"),
        F.max(F.struct("last_billed", "now", "then", "family", "price")).alias(
            "latest"
        ),
    )

    def get_retained_amount(metric: str) -> Column:
        is_retained = F.col("latest.last_billed") == F.col("previous_ciclo")
        return coalesce_zero(F.when(is_retained, F.col(f"latest.{metric}")))

    return (
        invoices.withColumn(
            "previous_ciclo", F.lag("ciclo").over(monthly_window(AGREEMENT_KEY))
        )
        .withColumn(
            "previous_total", F.lag("total").over(monthly_window(AGREEMENT_KEY))
        )
        .where(F.col("previous_ciclo").isNotNull())
        .select(
            *INVOICE_KEY,
            "previous_ciclo",
            "previous_total",
            "total",
            (F.col("total") - get_retained_amount("now")).cast(TOTAL).alias("joiners"),
            (get_retained_amount("then") - F.col("previous_total"))
            .cast(TOTAL)
            .alias("leavers"),
            get_retained_amount("family").alias("family_changes"),
            get_retained_amount("price").alias("price_changes"),
        )
    )


def find_billed_after_leaving(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find employees who are still billed although the ledger no longer lists them."""
    listed_months = ledger.groupBy(EMPLOYEE_KEY).agg(
        F.collect_set("ciclo").alias("listed")
    )
    last_listed = F.array_max(F.filter("listed", lambda month: month <= F.col("ciclo")))
    leavers = (
        totals.join(listed_months, EMPLOYEE_KEY)
        .withColumn("last_listed", last_listed)
        .where(F.col("last_listed") < F.col("ciclo"))
    )
    billed = (F.col("desconto_fatura") + F.col("custo_fatura")).cast(TOTAL)
    running_total = F.sum(billed).over(monthly_window([*ENROLMENT_KEY, "last_listed"]))
    return lookup_join(
        leavers, ledger.select(RUN_KEY).distinct(), RUN_KEY, "semi"
    ).select(
        *ACCOUNT_KEY,
        "last_listed",
        billed.alias("billed"),
        running_total.cast(TOTAL).alias("billed_so_far"),
    )


def detect_price_adjustments(lines: DataFrame) -> DataFrame:
    """Detect supplier price adjustments: invoices on which most prices moved in the same direction.

    Each person is compared with their last billed month in the same plan and at the same age,
    ignoring credits and zeros. ``rate`` is the median, so it is robust to outliers such as a
    misplaced decimal point.
    """
    person_keys = [*ENROLMENT_KEY, "certif", "plano", "idade"]
    price = F.col("price")
    previous_price = F.col("before")
    median_rate = F.median(price.cast("double") / previous_price.cast("double")) - 1
    return (
        lines.dropna(subset=[*person_keys, "custo"])
        .groupBy(*person_keys, "ciclo")
        .agg(F.max(F.col("desconto") + F.col("custo")).alias("price"))
        .withColumn("before", F.lag(price).over(monthly_window(person_keys)))
        .where((price > 0) & (previous_price > 0))
        .groupBy(*INVOICE_KEY, F.signum(price - previous_price).alias("direction"))
        .agg(
            F.count("*").alias("adjusted"),
            median_rate.alias("rate"),
            total(price - previous_price).alias("monthly_effect"),
        )
        .withColumn("compared", F.sum("adjusted").over(Window.partitionBy(INVOICE_KEY)))
        .where((F.col("direction") != 0) & (2 * F.col("adjusted") > F.col("compared")))
        .select(*INVOICE_KEY, "compared", "adjusted", "rate", "monthly_effect")
    )
