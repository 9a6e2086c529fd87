"""Summary and detail reports built from the audit results."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.functions.dates import format_report_date
from paytally.functions.money import (
    classify_status,
    is_divergent,
    format_money,
    coalesce_zero,
    signed_difference,
    total,
    is_within_tolerance,
)
from paytally.model import (
    ACCOUNT_KEY,
    EMPLOYEE_KEY,
    INVOICE_KEY,
    MONEY_TYPE,
    RUN_KEY,
    TOLERANCE,
    TOTAL,
)
from paytally.operators.matching import is_invoiced, is_in_ledger
from paytally.operators.ordering import add_row_number
from paytally.operators.skew import condense_crowded, repartition_by_keys
from paytally.sources.workspace import stage

# Column headers of the divergence report, and the message for a supplier with no divergences.
REPORT_HEADINGS = {
    "fornecedor": "Fornecedor",
    "matricula": "Matrícula",
    "nome": "Nome",
    "vidas": "Vidas",
    "esperado": "Esperado (R$)",
    "fatura": "Fatura (R$)",
    "diferenca": "Diferença (R$)",
    "status": "Status",
}
NO_DIVERGENCES = "✅ Sem divergências"

CURRENCY = "R$ "
SWEPT_TOLERANCES = tuple(map(Decimal, ("0", "0.01", "0.05", "0.10", "1.00", "10.00")))

_DEDUCTIONS = ["desconto_esperado", "desconto_fatura", "diferenca", "status"]


def _summary_aggregates() -> list[Column]:
    return [
        F.count_if(~is_divergent()).alias("qtd_ok"),
        F.count_if(is_divergent()).alias("qtd_div"),
        total("desconto_fatura").alias("fat_total"),
        total("desconto_esperado").alias("ref_total"),
    ]


def summarize_by_supplier(
    results: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compute counts, totals and flags for each invoice with both invoice lines and ledger rows.

    ``has_divergence`` and ``total_mismatch`` are independent: differences within tolerance can
    accumulate, and opposite errors can cancel out.
    """
    return (
        results.groupBy(INVOICE_KEY)
        .agg(
            F.count_if(F.col("desconto_esperado") > 0).alias("colaboradores"),
            *_summary_aggregates(),
            (F.bool_or(is_in_ledger()) & F.bool_or(is_invoiced())).alias("two_sided"),
        )
        .where("two_sided")
        .drop("two_sided")
        .withColumn("diferenca", (F.col("fat_total") - F.col("ref_total")).cast(TOTAL))
        .withColumn("has_divergence", F.col("qtd_div") > 0)
        .withColumn("total_mismatch", ~is_within_tolerance("diferenca", tolerance))
    )


def filter_clean_suppliers(summary: DataFrame) -> DataFrame:
    """Return the invoices in ``summary`` that have no employee-level divergences."""
    return summary.where(~F.col("has_divergence")).select(
        *INVOICE_KEY, "qtd_ok", "fat_total"
    )


def format_summary(summary: DataFrame, run_date: date) -> DataFrame:
    """Format a summary for display, with amounts as currency strings and a report date."""
    return summary.select(
        *INVOICE_KEY,
        "colaboradores",
        "qtd_ok",
        "qtd_div",
        format_money("fat_total", currency=CURRENCY).alias("fatura"),
        format_money("ref_total", currency=CURRENCY).alias("esperado"),
        format_money("diferenca", signed=True, currency=CURRENCY).alias("diferenca"),
        "total_mismatch",
        F.lit(format_report_date(run_date)).alias("report_date"),
    )


def select_divergent_rows(results: DataFrame) -> DataFrame:
    """Return the divergent rows with the columns needed for analyst review."""
    return results.where(is_divergent()).select(
        *ACCOUNT_KEY, "nome", "qtd_vidas", *_DEDUCTIONS
    )


def build_divergence_detail(results: DataFrame) -> DataFrame:
    """Return the divergent rows, numbered within each invoice in employee ID order."""
    order_cols = ["matricula", "desconto_esperado", "nome"]
    numbered = add_row_number(select_divergent_rows(results), INVOICE_KEY, order_cols)
    return numbered.select(
        *INVOICE_KEY, "position", "matricula", "nome", "qtd_vidas", *_DEDUCTIONS
    )


def build_divergence_report(results: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the divergent rows with formatted amounts, numbered within each run."""
    return add_row_number(results.where(is_divergent()), RUN_KEY, order_cols).select(
        *RUN_KEY,
        "position",
        "fornecedor",
        "matricula",
        "nome",
        F.col("qtd_vidas").alias("vidas"),
        format_money("desconto_esperado").alias("esperado"),
        format_money("desconto_fatura").alias("fatura"),
        format_money("diferenca", signed=True).alias("diferenca"),
        "status",
    )


def get_top_divergences(results: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` largest divergences per run. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy(RUN_KEY).orderBy(
        F.abs("diferenca").desc(), "fornecedor", "matricula", "desconto_esperado"
    )
    position = F.row_number().over(rank_window)
    return (
        results.where(is_divergent())
        .withColumn("position", position)
        .where(F.col("position") <= count)
        .select(
            *RUN_KEY,
            F.col("position").cast("bigint"),
            "fornecedor",
            "matricula",
            *_DEDUCTIONS,
        )
    )


def compute_employee_net_difference(
    results: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Net the divergences across suppliers into one payroll amount per employee and month."""
    difference = F.col("diferenca")
    return (
        results.where(is_divergent())
        .groupBy(*RUN_KEY, "matricula")
        .agg(
            F.min("nome").alias("nome"),
            F.array_join(F.sort_array(F.collect_set("fornecedor")), ", ").alias(
                "suppliers"
            ),
            total(difference, where=difference > 0).alias("overbilled"),
            total(-difference, where=difference < 0).alias("underbilled"),
            total(difference).alias("net"),
        )
        .withColumn("cancels_out", is_within_tolerance("net", tolerance))
    )


def build_summary_rollup(results: DataFrame) -> DataFrame:
    """Roll up totals per month and supplier, per month, per supplier, per employer and overall.

    Amounts are partially aggregated in each task. Only the distinct employee count needs a
    row-level shuffle, and it shuffles just the keys. The results are staged so that the audit is
    computed once for both aggregations.
    """
    disputed = F.when(is_divergent(), F.abs("diferenca")).alias("disputed")
    staged = stage(
        results.select(
            *ACCOUNT_KEY, "status", "desconto_fatura", "desconto_esperado", disputed
        )
    )
    amounts = _compute_subtotals(
        staged, *_summary_aggregates(), total("disputed").alias("disputed")
    )
    subtotals = amounts.unionByName(
        _count_distinct_employees(staged), allowMissingColumns=True
    )
    sums = [F.sum(name).alias(name) for name in ("qtd_ok", "qtd_div")]
    sums += [total(name).alias(name) for name in ("fat_total", "ref_total", "disputed")]

    by_employer, by_month, by_supplier = (F.grouping(key) == 0 for key in INVOICE_KEY)
    employee_count = (
        F.when(by_month & by_supplier, F.sum("on_invoice"))
        .when(by_month, F.sum("in_month"))
        .when(by_supplier, F.sum("at_supplier"))
        .otherwise(F.sum("ever"))
    )
    grouping_sets = [
        ["ciclo", "fornecedor"],
        ["ciclo"],
        ["fornecedor"],
        ["empresa_id"],
        [],
    ]
    # Each kind of subtotal covers all rows, so a level uses only one kind to avoid double counting.
    grouping_sets = [["of_employer", *group_cols] for group_cols in grouping_sets]
    return (
        subtotals.groupingSets(grouping_sets, "of_employer", *INVOICE_KEY)
        .agg(by_employer.alias("by_employer"), employee_count.alias("employees"), *sums)
        .where("by_employer = of_employer AND employees > 0")
        .drop("by_employer", "of_employer")
        .withColumn("div_rate", F.col("qtd_div") / (F.col("qtd_ok") + F.col("qtd_div")))
    )


def _compute_subtotals(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per month and supplier, and separately per employer (flagged ``of_employer``)."""
    grouped = df.groupingSets([["ciclo", "fornecedor"], ["empresa_id"]], *INVOICE_KEY)
    return grouped.agg(
        (F.grouping("empresa_id") == 0).alias("of_employer"), *aggregates
    )


def _count_distinct_employees(df: DataFrame) -> DataFrame:
    """Compute additive distinct counts by counting only each employee's first account per group."""
    keys = condense_crowded(
        df.select(ACCOUNT_KEY), EMPLOYEE_KEY, lambda skewed_rows: skewed_rows.distinct()
    )
    month_window = Window.partitionBy(EMPLOYEE_KEY).orderBy("ciclo", "fornecedor")
    supplier_window = Window.partitionBy(EMPLOYEE_KEY).orderBy("fornecedor")

    def is_first_occurrence(key: Column, window: WindowSpec) -> Column:
        return ~F.lag(key).over(window).eqNullSafe(key)

    first_occurrence_flags = {
        "on_invoice": is_first_occurrence(
            F.struct("ciclo", "fornecedor"), month_window
        ),
        "in_month": is_first_occurrence(F.col("ciclo"), month_window),
        "ever": F.lag("ciclo").over(month_window).isNull(),
    }
    accounts = (
        repartition_by_keys(keys, *EMPLOYEE_KEY)
        .withColumns(first_occurrence_flags)
        .where("on_invoice")
    )
    accounts = accounts.withColumn(
        "at_supplier", is_first_occurrence(F.col("fornecedor"), supplier_window)
    )
    counts = (
        F.count_if(name).alias(name)
        for name in [*first_occurrence_flags, "at_supplier"]
    )
    return _compute_subtotals(accounts, *counts)


def sweep_tolerances(
    results: DataFrame, tolerances: Sequence[Decimal] = SWEPT_TOLERANCES
) -> DataFrame:
    """Count OK and divergent rows and sum the tolerated differences, per supplier and tolerance."""

    def build_metrics(tolerance: Decimal) -> Column:
        within_tolerance = is_within_tolerance("diferenca", tolerance)
        return F.struct(
            F.lit(tolerance).cast(MONEY_TYPE).alias("tolerancia"),
            F.count_if(within_tolerance).alias("qtd_ok"),
            F.count_if(~within_tolerance).alias("qtd_div"),
            total(F.abs("diferenca"), where=within_tolerance).alias("absorbed"),
        )

    sweep = results.groupBy("fornecedor").agg(
        F.array(*map(build_metrics, tolerances)).alias("sweep")
    )
    return sweep.select("fornecedor", F.inline("sweep"))


def summarize_match_presence(results: DataFrame) -> DataFrame:
    """Summarize by status and source presence to distinguish missing employees from zero amounts."""
    presence = (
        F.when(~is_in_ledger(), "invoice")
        .when(~is_invoiced(), "ledger")
        .otherwise("both")
    )
    return results.groupBy(
        "ciclo", "fornecedor", presence.alias("presence"), "status"
    ).agg(F.count("*").alias("result_rows"), total("diferenca").alias("diferenca"))


def find_cost_divergences(
    results: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return rows whose employer cost diverges. ``deduction_ok`` flags those the audit misses."""
    invoiced = coalesce_zero("custo_fatura")
    expected = coalesce_zero("custo_esperado")
    difference = signed_difference(invoiced, expected)
    return results.select(
        *ACCOUNT_KEY,
        expected.alias("custo_esperado"),
        invoiced.alias("custo_fatura"),
        difference.alias("diferenca"),
        classify_status(difference, invoiced, expected, tolerance).alias("status"),
        (~is_divergent()).alias("deduction_ok"),
    ).where(~is_within_tolerance("diferenca", tolerance))
