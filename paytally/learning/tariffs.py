"""Estimate supplier tariffs from past invoices to predict prices for new lines without a ledger.

Price is modeled as the supplier's rate for the plan and age, times the employer's price level for
that month. The two factors are fitted alternately, each as the median of the other's residuals
(Tukey's median polish on log prices), which is robust to fees and misplaced decimal points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import coalesce_zero
from paytally.model import AGREEMENT_KEY, INVOICE_KEY, TOTAL
from paytally.operators.skew import lookup_join
from paytally.sources.workspace import stage

_RATE_COLUMNS = ["fornecedor", "plano", "idade"]
# Join keys in priority order: the exact rate, then fallbacks for a missing or unseen age or plan.
_RATE_FALLBACK_KEYS = [
    _RATE_COLUMNS,
    ["fornecedor", "plano"],
    ["fornecedor", "idade"],
    ["fornecedor"],
]
# Prices are binned at 0.01% resolution, which bounds the histogram size.
_LOG_BIN_WIDTH = 1e-4


def predict_prices(lines_df: DataFrame, cutoff: str) -> DataFrame:
    """Return the billed and predicted price of each line from month ``cutoff`` onward.

    Only earlier lines are used for training, so suppliers with no history are excluded. Known
    employers use their latest price level, and new employers use the supplier's median level.
    """
    price = (F.col("desconto") + F.col("custo")).cast(TOTAL)
    priced_df = lines_df.withColumn("price", price).where(F.col("price") > 0)
    train_df = priced_df.where(F.col("ciclo") < cutoff)

    rates_df = _compute_histogram_medians(
        train_df, _RATE_COLUMNS, F.log("price"), "rate"
    )
    with_levels_df = lookup_join(
        train_df, _estimate_price_levels(train_df, rates_df), INVOICE_KEY, "left"
    )
    rates_df = _compute_histogram_medians(
        with_levels_df, _RATE_COLUMNS, F.log("price") - coalesce_zero("level"), "rate"
    )
    latest_levels_df = (
        _estimate_price_levels(train_df, rates_df)
        .groupBy(AGREEMENT_KEY)
        .agg(F.max_by("level", "ciclo").alias("level"))
    )
    median_levels_df = stage(
        latest_levels_df.groupBy("fornecedor").agg(
            F.percentile_approx("level", 0.5).alias("usual")
        )
    )

    predict_df = priced_df.where(F.col("ciclo") >= cutoff).withColumn(
        "best", F.lit(None)
    )
    mean_rate = (F.sum(F.col("rate") * F.col("lines")) / F.sum("lines")).alias("rate")
    for join_keys in _RATE_FALLBACK_KEYS:
        predict_df = lookup_join(
            predict_df, rates_df.groupBy(join_keys).agg(mean_rate), join_keys, "left"
        )
        predict_df = predict_df.withColumn("best", F.coalesce("best", "rate")).drop(
            "rate"
        )
    predict_df = lookup_join(
        lookup_join(predict_df, latest_levels_df, AGREEMENT_KEY, "left"),
        median_levels_df,
        ["fornecedor"],
        "left",
    )
    predicted_price = F.exp(F.col("best") + coalesce_zero(F.coalesce("level", "usual")))
    return predict_df.select(
        "line_id", "fornecedor", "price", predicted_price.alias("predicted_price")
    ).dropna()


def _estimate_price_levels(train_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    return _compute_histogram_medians(
        lookup_join(train_df, rates_df, _RATE_COLUMNS),
        INVOICE_KEY,
        F.log("price") - F.col("rate"),
        "level",
    )


def _compute_histogram_medians(
    df: DataFrame, keys: list[str], log_value: Column, output_col: str
) -> DataFrame:
    """Compute the median and ``lines`` count per key from a histogram built before the shuffle."""
    histogram_df = df.groupBy(*keys, F.rint(log_value / _LOG_BIN_WIDTH)).agg(
        F.min(log_value).alias("value"), F.count("*").alias("lines")
    )
    median = F.percentile("value", 0.5, F.col("lines")).alias(output_col)
    return stage(histogram_df.groupBy(keys).agg(median, F.sum("lines").alias("lines")))
