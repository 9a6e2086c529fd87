"""Predict which divergences will persist until the next audit, so they can be prioritized."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.money import is_divergent, coalesce_zero
from paytally.model import (
    ACCOUNT_KEY,
    ENROLMENT_KEY,
    INVOICE_KEY,
    STATUS_INVOICE_ONLY,
    STATUS_LEDGER_ONLY,
)
from paytally.operators.history import (
    monthly_window,
    in_next_audit,
    in_previous_audit,
    streak_id,
)
from paytally.operators.matching import is_in_ledger
from paytally.operators.skew import lookup_join
from paytally.sources.workspace import stage


def score_divergences(
    results_df: DataFrame, calendar_df: DataFrame, cutoff: str
) -> DataFrame:
    """Score divergent accounts from month ``cutoff`` onward by their probability of persisting.

    To avoid leakage, training uses only examples whose outcome was known before that month, and
    features use only the example's own month and earlier ones. ``lasted`` is the label, if known.
    """
    examples_df = stage(_build_examples(results_df, calendar_df)).withColumn(
        "features", array_to_vector("traits")
    )
    train_df = examples_df.where(F.col("next_ciclo") < cutoff)
    predict_df = examples_df.where(F.col("ciclo") >= cutoff)
    if train_df.select("lasted").distinct().count() < 2:
        return predict_df.select(*ACCOUNT_KEY, "lasted", F.lit(0.5).alias("score"))
    # Disable bootstrapping so the model does not depend on how the examples are partitioned.
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=6, minInstancesPerNode=5, bootstrap=False, seed=0
    )
    scored_df = classifier.fit(
        train_df.withColumn("label", F.col("lasted").cast("int"))
    ).transform(predict_df)
    return scored_df.select(
        *ACCOUNT_KEY, "lasted", vector_to_array("probability")[1].alias("score")
    )


def _build_examples(results_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    def sum_as_double(amount: Column | str) -> Column:
        return F.sum(amount).cast("double")

    accounts_df = (
        results_df.where(is_divergent())
        .groupBy(ACCOUNT_KEY)
        .agg(
            sum_as_double("diferenca").alias("difference"),
            sum_as_double(F.abs("desconto_esperado") + F.abs("desconto_fatura")).alias(
                "volume"
            ),
            sum_as_double(
                coalesce_zero("custo_fatura") - coalesce_zero("custo_esperado")
            ).alias("cost_difference"),
            F.bool_or(F.col("status") == STATUS_INVOICE_ONLY).alias("invoice_only"),
            F.bool_or(F.col("status") == STATUS_LEDGER_ONLY).alias("ledger_only"),
            F.count_if(is_in_ledger()).alias("ledger_rows"),
            coalesce_zero(F.max("qtd_vidas")).alias("lives"),
        )
    )
    difference = F.col("difference")
    previous_difference = F.when(
        in_previous_audit(), F.lag(difference).over(monthly_window())
    )
    features = [
        *map(
            F.col, ("difference", "invoice_only", "ledger_only", "ledger_rows", "lives")
        ),
        F.abs(difference),
        F.try_divide(difference, "volume"),
        F.try_divide("cost_difference", difference),
        F.try_divide(previous_difference, difference),
        F.col("audit_no") == 1,
        F.row_number().over(monthly_window()),
        F.row_number().over(monthly_window([*ENROLMENT_KEY, "streak"])),
    ]
    return (
        lookup_join(accounts_df, calendar_df, INVOICE_KEY)
        .withColumn("streak", streak_id())
        .select(
            *ACCOUNT_KEY,
            "next_ciclo",
            F.when(F.col("next_ciclo").isNotNull(), in_next_audit()).alias("lasted"),
            F.array(
                *(coalesce_zero(feature.cast("double")) for feature in features)
            ).alias("traits"),
        )
    )
