"""Data quality checks for typed feed errors that the audit would silently aggregate or skip."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import (
    coalesce_zero,
    signed_difference,
    total,
    is_within_tolerance,
)
from paytally.functions.text import (
    extract_family_number,
    normalize_text,
    is_holder_certificate,
)
from paytally.model import (
    ACCOUNT_KEY,
    STATUS_AMOUNT_MISMATCH,
    EMPLOYEE_KEY,
    INVOICE_KEY,
    TOLERANCE,
    TOTAL,
)
from paytally.operators.matching import (
    union_deductions,
    aggregate_by_employee,
    filter_usable_entries,
    filter_usable_lines,
)
from paytally.operators.ordering import add_running_total
from paytally.operators.skew import lookup_join
from paytally.sources.workspace import checkpoint, stage

_PEER_GROUP_KEY = ["fornecedor", "plano", "idade"]


def find_unaudited_suppliers(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find invoices with usable rows in only one of the two feeds, and total those rows."""
    missing_side = F.when(F.bool_and("billed"), "ledger").when(
        ~F.bool_or("billed"), "invoice"
    )
    return (
        union_deductions(lines, ledger)
        .groupBy(INVOICE_KEY)
        .agg(
            missing_side.alias("missing"),
            F.count_distinct("matricula").alias("employees"),
            total("amount").alias("amount"),
        )
        .where(F.col("missing").isNotNull())
    )


def find_duplicate_ledger_keys(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find accounts with duplicate ledger entries and how much they inflate the invoiced total."""
    duplicates = (
        filter_usable_entries(ledger)
        .groupBy(ACCOUNT_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.min("desconto_esperado").cast(TOTAL).alias("min_esperado"),
            F.max("desconto_esperado").cast(TOTAL).alias("max_esperado"),
        )
        .where(F.col("entries") > 1)
    )
    invoiced = coalesce_zero("desconto_fatura")
    return duplicates.join(
        aggregate_by_employee(filter_usable_lines(lines)), ACCOUNT_KEY, "left"
    ).select(
        *duplicates.columns,
        invoiced.alias("desconto_fatura"),
        (invoiced * (F.col("entries") - 1)).cast(TOTAL).alias("overcounted"),
    )


def find_duplicate_lives(lines: DataFrame) -> DataFrame:
    """Find people billed more than once on the same invoice. Credits do not count as duplicates."""

    def sum_excluding_first(column: str) -> Column:
        return (total(column) - F.min_by(coalesce_zero(column), "line_id")).cast(TOTAL)

    return (
        filter_usable_lines(lines)
        .where(F.col("certif").isNotNull() & (F.col("desconto") >= 0))
        .groupBy(*ACCOUNT_KEY, "certif")
        .agg(
            F.count("*").alias("times_billed"),
            F.min("line_id").alias("first_line_id"),
            sum_excluding_first("desconto").alias("extra_desconto"),
            sum_excluding_first("custo").alias("extra_custo"),
        )
        .where(F.col("times_billed") > 1)
    )


def check_ledger_arithmetic(
    ledger: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return ledger rows whose deduction and cost do not add up to the expected price."""
    deduction_plus_cost = F.col("desconto_esperado") + F.col("custo_esperado")
    gap = signed_difference(F.col("fatura_esperada"), deduction_plus_cost).alias("gap")
    return (
        filter_usable_entries(ledger)
        .select(
            *ACCOUNT_KEY, "fatura_esperada", "desconto_esperado", "custo_esperado", gap
        )
        .where(~is_within_tolerance("gap", tolerance))
    )


def find_invalid_families(lines: DataFrame) -> DataFrame:
    """Find families on an invoice that have no policyholder or are charged to multiple employees."""
    return (
        filter_usable_lines(lines)
        .withColumn("family", extract_family_number(F.col("certif")))
        .where(F.col("family").isNotNull())
        .groupBy(*INVOICE_KEY, "family")
        .agg(
            F.count("*").alias("lives"),
            F.count_if(is_holder_certificate(F.col("certif"))).alias("holders"),
            F.count_distinct("matricula").alias("employees"),
            total("desconto").alias("desconto"),
        )
        .where((F.col("holders") == 0) | (F.col("employees") > 1))
    )


def find_name_variants(ledger: DataFrame) -> DataFrame:
    """Find employees whose name has multiple spellings.

    The differences are cosmetic if all spellings normalize to one value (``folded_spellings`` is 1).
    """
    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), "nome"))
    return (
        filter_usable_entries(ledger)
        .where(F.col("nome").isNotNull())
        .groupBy(*EMPLOYEE_KEY, "nome")
        .count()
        .withColumn("folded", normalize_text(F.col("nome")))
        .groupBy(EMPLOYEE_KEY)
        .agg(
            most_frequent["nome"].alias("usual_name"),
            F.count("*").alias("spellings"),
            F.count_distinct("folded").alias("folded_spellings"),
        )
        .where(F.col("spellings") > 1)
    )


def find_overcharge_lines(
    results: DataFrame, lines: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Find lines whose deduction alone explains an overcharge, such as an unlisted dependant."""
    overcharge = F.when(F.col("status") == STATUS_AMOUNT_MISMATCH, F.col("diferenca"))
    overcharged_accounts = (
        results.groupBy(ACCOUNT_KEY)
        .agg(F.count("*").alias("rows"), F.max(overcharge).alias("diferenca"))
        .where((F.col("rows") == 1) & (F.col("diferenca") > 0))
    )
    candidates = checkpoint(
        lookup_join(filter_usable_lines(lines), overcharged_accounts, ACCOUNT_KEY)
        .where(is_within_tolerance(F.col("desconto") - F.col("diferenca"), tolerance))
        .select(
            "line_id", *ACCOUNT_KEY, "certif", "beneficiario", "desconto", "diferenca"
        )
    )
    candidate_counts = candidates.groupBy(ACCOUNT_KEY).agg(
        F.count("*").alias("candidates")
    )
    return lookup_join(candidates, candidate_counts, ACCOUNT_KEY).select(
        *candidates.columns, "candidates"
    )


def find_price_outliers(
    lines: DataFrame, factor: int = 3, min_peers: int = 5
) -> DataFrame:
    """Find lines priced far from the exact median for the same supplier, plan and age.

    A peer group spans all employers, so the median is computed from a histogram of its prices.
    """
    price = F.col("price")
    median = F.col("median_price")
    priced_lines = lines.select(
        "line_id",
        *_PEER_GROUP_KEY,
        (F.col("desconto") + F.col("custo")).cast(TOTAL).alias("price"),
    ).dropna()
    histogram = priced_lines.groupBy(*_PEER_GROUP_KEY, "price").count()
    cumulative_counts = add_running_total(
        histogram, _PEER_GROUP_KEY, ["price"], F.col("count"), "up_to_here"
    )
    group_sizes = cumulative_counts.groupBy(_PEER_GROUP_KEY).agg(
        F.sum("count").alias("peers")
    )
    medians = (
        lookup_join(
            cumulative_counts,
            group_sizes.where(F.col("peers") >= min_peers),
            _PEER_GROUP_KEY,
        )
        .where(2 * F.col("up_to_here") >= F.col("peers"))
        .groupBy(*_PEER_GROUP_KEY, "peers")
        .agg(F.min("price").alias("median_price"))
        .where(median > 0)
    )
    return (
        lookup_join(priced_lines, stage(medians), _PEER_GROUP_KEY)
        .where((price > factor * median) | (factor * price < median))
        .select("line_id", *_PEER_GROUP_KEY, "price", "median_price", "peers")
    )
