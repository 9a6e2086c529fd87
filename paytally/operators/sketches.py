"""Approximate aggregations across all employers, using fixed-size mergeable sketches.

Each runs in a single pass and shuffles only sketches, regardless of supplier skew.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import is_divergent
from paytally.model import TOTAL

# 2^14 registers give a standard error of about 0.8 percent.
_HLL_REGISTER_BITS = 14
# Rank and frequency errors are at most about 0.04 percent of the row count.
_SKETCH_ENTRIES = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_OVERFLOW_SENTINEL = 2**63 - 1


def estimate_covered_lives(lines: DataFrame) -> DataFrame:
    """Estimate distinct people on each supplier's usable lines, per month and overall (null ``ciclo``)."""
    person_hash = F.xxhash64("empresa_id", "certif")
    monthly_sketches = (
        lines.where(F.col("certif").isNotNull())
        .groupBy("fornecedor", "ciclo")
        .agg(
            F.count("*").alias("billed_lines"),
            F.hll_sketch_agg(person_hash, _HLL_REGISTER_BITS).alias("people"),
        )
    )
    grouping_sets = [["fornecedor", "ciclo"], ["fornecedor"]]
    return monthly_sketches.groupingSets(grouping_sets, "fornecedor", "ciclo").agg(
        F.sum("billed_lines").alias("billed_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("lives"),
    )


def estimate_difference_quantiles(results: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of absolute divergences per supplier and month."""
    abs_difference = F.abs("diferenca")
    # Differences have four decimal places. Scaled integers represent them exactly, unlike doubles.
    scaled_difference = F.coalesce(
        (abs_difference * 10_000).try_cast("bigint"), F.lit(_OVERFLOW_SENTINEL)
    )
    monthly_sketches = (
        results.where(is_divergent())
        .groupBy("fornecedor", "ciclo")
        .agg(
            F.count("*").alias("qtd_div"),
            F.kll_sketch_agg_bigint(scaled_difference, _SKETCH_ENTRIES).alias("sketch"),
            F.max(abs_difference).alias("largest"),
        )
    )

    def estimate_quantile(probability: float) -> Column:
        scaled_quantile = F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability))
        amount = F.when(
            scaled_quantile != _OVERFLOW_SENTINEL,
            scaled_quantile * F.lit(Decimal("0.0001")),
        )
        return F.coalesce(amount.cast(TOTAL), "largest")

    quantiles = [
        estimate_quantile(probability).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return monthly_sketches.select(
        "fornecedor", "ciclo", "qtd_div", *quantiles, "largest"
    )


def find_frequent_differences(results: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Find amounts, such as fees, that occur in at least ``1 / one_in_n`` of a supplier's divergences."""
    k = F.lit(2 * one_in_n)
    max_items_tracked = F.lit(max(_SKETCH_ENTRIES, 100 * one_in_n))
    top_k = F.call_function("approx_top_k", F.col("diferenca"), k, max_items_tracked)
    return (
        results.where(is_divergent())
        .groupBy("fornecedor")
        .agg(top_k.alias("commonest"), F.count("*").alias("qtd_div"))
        .select(
            "fornecedor",
            F.inline("commonest").alias("diferenca", "occurrences"),
            "qtd_div",
        )
        .where(F.col("occurrences") * one_in_n >= F.col("qtd_div"))
    )
