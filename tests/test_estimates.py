"""Test sketches against exact results and models against held-out data."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, floor
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from paytally import FeedAudit
from paytally.learning.lasting import score_divergences
from paytally.learning.tariffs import predict_prices
from paytally.operators.sketches import find_frequent_differences
from paytally.queries import feeds
from paytally.queries.feeds_sql import WITH_RESULTS
from paytally.sources.tables import read_table
from tests.builders import table
from tests.support import assert_same_rows, to_multiset, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_approx_covered_lives_are_within_five_percent(spark, data_dir):
    sql = f"""{WITH_RESULTS}
    SELECT fornecedor, ciclo, count(*), count(DISTINCT (empresa_id, certif)) FROM lines
    WHERE certif IS NOT NULL GROUP BY fornecedor, ROLLUP (ciclo)
    """
    expected = {row[:3]: row[3] for row in to_multiset(run_sql(data_dir, sql))}
    actual = {
        row[:3]: row[3]
        for row in to_multiset(feeds.approx_covered_lives(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    abs_diffs = defaultdict(list)
    sql = f"{WITH_RESULTS} SELECT fornecedor, ciclo, abs(diferenca) FROM divergent"
    for *group, abs_diff in sorted(to_multiset(run_sql(data_dir, sql)).elements()):
        abs_diffs[tuple(group)].append(abs_diff)
    rows = feeds.approx_difference_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(abs_diffs.keys())
    for row in rows:
        ranked = abs_diffs[row[:2]]
        rank_error = Fraction("0.005")
        assert (row.qtd_div, row.largest) == (len(ranked), ranked[-1])
        for percentile in (50, 90, 99):
            quantile = Fraction(percentile, 100)
            min_rank = floor((quantile - rank_error) * len(ranked))
            max_rank = ceil((quantile + rank_error) * len(ranked))
            assert row[f"p{percentile}"] in ranked[max(min_rank - 1, 0) : max_rank]


def test_frequent_differences_are_within_error_bound_above_sketch_capacity(spark):
    amounts = [*range(100, 60_100), *[5] * 3000, *[-5] * 650, *[7] * 300]
    Random(6).shuffle(amounts)
    results_df = spark.createDataFrame(
        [(amount,) for amount in amounts], "diferenca int"
    ).selectExpr(
        "'Unimed' AS fornecedor",
        "cast(diferenca AS decimal(28, 6))",
        "'open' AS status",
    )
    rows = find_frequent_differences(results_df).collect()
    assert {row.qtd_div for row in rows} == {len(amounts)}
    actual = {row.diferenca: row.occurrences for row in rows}
    assert actual == pytest.approx({5: 3000, -5: 650}, abs=0.005 * len(amounts))


def test_frequent_differences_are_exact_within_sketch_capacity(spark, data_dir):
    sql = f"""{WITH_RESULTS}
    SELECT fornecedor, diferenca, count(*) AS occurrences,
        sum(count(*)) OVER (PARTITION BY fornecedor)::BIGINT AS qtd_div
    FROM divergent GROUP BY fornecedor, diferenca QUALIFY 100 * occurrences >= qtd_div
    """
    assert_same_rows(
        feeds.frequent_differences(spark, data_dir), run_sql(data_dir, sql)
    )


def test_divergence_scores_do_not_leak_future_data(spark, sample_dir):
    def get_january_scores(last_month: str):
        table_names = ("invoice_lines", "ledger_entries")
        tables = (read_table(spark, sample_dir, name) for name in table_names)
        audit = FeedAudit(*(df.where(F.col("ciclo") <= last_month) for df in tables))
        scores_df = score_divergences(audit.matched, audit.calendar, "2026-01")
        return scores_df.where(F.col("ciclo") == "2026-01").drop("lasted")

    assert_same_rows(get_january_scores("2026-03"), get_january_scores("2026-01"))


def test_predicts_prices_for_known_suppliers_from_history_only(spark):
    def make_line(ciclo: str, price, **overrides) -> dict:
        return {
            "ciclo": ciclo,
            "plano": "A",
            "idade": 30,
            "desconto": price,
            "custo": 0,
        } | overrides

    scoring_lines = [
        make_line("2026-03", 999),
        make_line("2026-03", 999, plano=None, empresa_id=8),
        make_line("2026-03", 999, plano="B", idade=None),
        make_line("2026-03", 999, fornecedor="Vaga"),
        make_line("2026-03", 999, fornecedor="Nova"),
        make_line("2026-03", -1),
        make_line("2026-03", None),
    ]
    training_lines = [make_line("2026-02", price) for price in (100, 100, 100, 10_000)]
    training_lines.append(
        make_line("2026-02", 7, fornecedor="Vaga", plano=None, idade=None)
    )
    predictions_df = predict_prices(
        table(spark, "invoice_lines", scoring_lines + training_lines), "2026-03"
    )
    actual = {row.line_id: row.predicted_price for row in predictions_df.collect()}
    assert actual == pytest.approx({0: 100, 1: 100, 2: 100, 3: 7})
