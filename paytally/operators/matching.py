"""The core of the audit: total each employee's lines, meet the ledger, classify the difference."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import (
    classify_status,
    coalesce_zero,
    signed_difference,
    total,
)
from paytally.model import (
    ACCOUNT_KEY,
    EXPECTED_AMOUNT_COLUMNS,
    INVOICED_METRIC_COLUMNS,
    TOLERANCE,
    TOTAL,
)
from paytally.operators.skew import skew_safe_outer_join


def has_employee_id() -> Column:
    """Whether a row of a typed feed names an employee."""
    return F.col("matricula").isNotNull() & (F.col("matricula") != 0)


def is_usable_line() -> Column:
    """Whether an invoice line names an employee and a deduction."""
    return has_employee_id() & F.col("desconto").isNotNull()


def filter_usable_lines(lines: DataFrame) -> DataFrame:
    """The invoice lines that take part in the audit."""
    return lines.where(is_usable_line())


def filter_usable_entries(ledger: DataFrame) -> DataFrame:
    """The ledger rows that take part in the audit, with 0 for the amounts left blank."""
    filled = {name: coalesce_zero(name) for name in EXPECTED_AMOUNT_COLUMNS}
    return ledger.where(has_employee_id()).withColumns(filled)


def union_deductions(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Both feeds' usable rows in one table: the account, ``amount`` and whether ``billed``."""

    def side(rows: DataFrame, amount: str, billed: bool) -> DataFrame:
        return rows.select(
            *ACCOUNT_KEY, F.col(amount).alias("amount"), F.lit(billed).alias("billed")
        )

    expected = side(filter_usable_entries(ledger), "desconto_esperado", False)
    return side(filter_usable_lines(lines), "desconto", True).union(expected)


def invoice_aggregates() -> list[Column]:
    """Aggregates over invoice lines: deduction, cost and the number of lives billed."""
    return [
        total("desconto").alias("desconto_fatura"),
        total("custo").alias("custo_fatura"),
        F.count("*").alias("qtd_vidas"),
    ]


def aggregate_by_employee(lines: DataFrame, keys: list[str] = ACCOUNT_KEY) -> DataFrame:
    """Add up the lines of a holder and their dependants. A person billed twice counts twice."""
    return lines.groupBy(keys).agg(*invoice_aggregates())


def match_and_classify(
    totals: DataFrame,
    ledger: DataFrame,
    keys: list[str] = ACCOUNT_KEY,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """One classified row per ledger row, plus one per employee who is only invoiced.

    ``totals`` has one row per key. An employee listed twice meets the whole total both times.
    """
    matched = skew_safe_outer_join(
        ledger.select(*keys, "nome", *EXPECTED_AMOUNT_COLUMNS),
        totals.select(*keys, *INVOICED_METRIC_COLUMNS),
        keys,
    )
    return classify(matched, tolerance)


def classify(matched: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Add ``diferenca`` and ``status`` to rows that hold both sides' figures.

    A missing side's deduction counts as 0 and its other columns stay null. Costs are carried
    along and never affect the status.
    """
    invoiced = F.col("desconto_fatura")
    expected = F.col("desconto_esperado")
    carried = ("fatura_esperada", "custo_esperado", "custo_fatura")
    return (
        matched.withColumns(
            {
                "desconto_fatura": coalesce_zero(invoiced).cast(TOTAL),
                "desconto_esperado": coalesce_zero(expected).cast(TOTAL),
                **{name: F.col(name).cast(TOTAL) for name in carried},
            }
        )
        .withColumn("diferenca", signed_difference(invoiced, expected))
        .withColumn(
            "status", classify_status(F.col("diferenca"), invoiced, expected, tolerance)
        )
    )


def classify_accounts(
    deductions: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """One row per account of ``deductions_of``, by a single aggregation and no join.

    An account that the ledger lists more than once has no one ``diferenca`` and ``status``, so
    both are null.
    """
    billed = F.col("billed")
    invoiced = F.col("invoiced")
    expected = F.col("expected")
    status = classify_status(F.col("diferenca"), invoiced, expected, tolerance)
    return (
        deductions.groupBy(ACCOUNT_KEY)
        .agg(
            total("amount", where=billed).alias("invoiced"),
            total("amount", where=~billed).alias("expected"),
            (F.count_if(~billed) <= 1).alias("is_single"),
        )
        .withColumn(
            "diferenca",
            F.when(F.col("is_single"), signed_difference(invoiced, expected)),
        )
        .select(
            *ACCOUNT_KEY,
            "diferenca",
            F.when(F.col("is_single"), status).alias("status")
        )
    )


def is_in_ledger() -> Column:
    """Whether a result row comes from a ledger row, whatever its amounts."""
    return F.col("fatura_esperada").isNotNull()


def is_invoiced() -> Column:
    """Whether a result row has at least one invoice line, whatever its amounts."""
    return F.col("qtd_vidas").isNotNull()
