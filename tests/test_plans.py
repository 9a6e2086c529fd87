"""Test the physical plan properties that determine whether the jobs scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paytally import BUILT_IN, FeedAudit, Registry, audit_sheets
from paytally.extra_suppliers import ZEFIRA_ODONTO
from paytally.model import ACCOUNT_KEY
from paytally.operators import layout, routing
from paytally.operators.skew import condense_crowded, lookup_join, skew_safe_outer_join
from paytally.plans import delivery
from paytally.plans.sheet_audit import open_all_files
from paytally.queries import feeds, history, inputs, quality, records, sheets, workbooks
from paytally.sources.tables import read_table
from tests.support import get_executed_plan, settings


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def nothing_is_small(spark):
    """Simulate how an untuned Spark session plans large tables, using the small test tables."""
    spark_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    return spark.range(0, 60_000, numPartitions=12).select(
        key.alias("k"), F.rand(1).alias("v")
    )


def get_max_partition_share(df) -> float:
    partition_counts = (
        df.groupBy(F.spark_partition_id()).agg(F.count("v").alias("rows")).collect()
    )
    return max(row.rows for row in partition_counts) / sum(
        row.rows for row in partition_counts
    )


def test_lookup_join_on_aggregated_table_uses_aqe_skew_join(skewed, nothing_is_small):
    joined_df = lookup_join(skewed, skewed.groupBy("k").count(), ["k"], "left")
    assert "skew=true" in get_executed_plan(joined_df)
    assert "skew=true" in get_executed_plan(joined_df.groupBy("k", "v").max("count"))


def test_skew_safe_outer_join_spreads_hot_key_across_partitions(
    skewed, nothing_is_small
):
    totals_df = skewed.groupBy("k").count()
    assert get_max_partition_share(skewed.join(totals_df, "k", "full")) > 1 / 3
    assert (
        get_max_partition_share(
            skew_safe_outer_join(skewed, totals_df, ["k"], crowded_rows=1000)
        )
        < 1 / 8
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_only_hot_key_rows_are_preaggregated(skewed, nothing_is_small, hot_key):
    def sum_by_key(hot_df):
        return hot_df.groupBy("k").agg(F.sum("v").alias("v"))

    df = skewed.union(skewed).replace(-1, hot_key, "k").withColumn("v", F.lit(1))
    counts_df = (
        condense_crowded(df, ["k"], sum_by_key, crowded_rows=1000).groupBy("v").count()
    )
    assert dict(counts_df.collect()) == {1: 80_000, 40_000: 1}


@pytest.mark.parametrize(
    "query",
    [
        feeds.reconcile,
        feeds.summary_rollup,
        feeds.tolerance_sweep,
        history.status_transitions,
        history.billed_after_leaving,
        quality.suggest_id_matches,
        sheets.ledger_layout,
        sheets.lines_truthy_policy,
    ],
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, data_dir, nothing_is_small, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert not re.search("Python|InArrow|Cartesian|Broadcast|SinglePartition", plan)


def test_supplier_summary_scans_each_feed_once_with_column_pruning(spark, data_dir):
    plan = get_executed_plan(feeds.supplier_summary(spark, data_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scans) == 2 and not re.search("nome|custo|beneficiario", "".join(scans))


def test_reconcile_has_no_redundant_scans_or_shuffles(spark, data_dir):
    plan = get_executed_plan(feeds.reconcile(spark, data_dir))
    assert plan.count("FileScan") == 3 and plan.count("Exchange hashpartitioning") == 2


def test_rollup_shuffles_rows_once_with_key_columns_only(spark, data_dir):
    plan = get_executed_plan(feeds.summary_rollup(spark, data_dir))
    shuffle_pattern = (
        r"Exchange hashpartitioning\([^)]*matricula.*?FileScan parquet \[(.*?)\]"
    )
    [columns] = re.findall(shuffle_pattern, plan, re.DOTALL)
    assert re.findall(r"(\w+)#", columns) == ACCOUNT_KEY
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert sum("spark_grouping_id" not in keys for keys in shuffles) == 1


@pytest.mark.parametrize(
    "query", [history.status_transitions, history.offsetting_differences]
)
def test_history_queries_shuffle_by_account_once(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    key_pattern = "".join(rf"{name}#\w+, " for name in ACCOUNT_KEY)
    assert (
        len(re.findall(rf"hashpartitioning\({key_pattern}", plan)) == 1
        and "Outer" not in plan
    )


def test_sheet_results_are_joined_only_to_failures(spark, data_dir, nothing_is_small):
    plan = get_executed_plan(sheets.reconcile_all_suppliers(spark, data_dir))
    assert sorted(re.findall("Inner|FullOuter|LeftAnti", plan)) == [
        "FullOuter",
        "LeftAnti",
    ]


def test_exported_rows_are_shuffled_and_sorted_once(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        delivery, "write_files", lambda df, _: plans.append(get_executed_plan(df))
    )
    audit = audit_sheets(inputs.load_workbooks(spark, data_dir))
    delivery.export_workbooks(audit, "unused", inputs.RUN_DATE)
    assert re.findall(r"Sort \[|Exchange|ExistingRDD", plans[0]) == [
        "Sort [",
        "Exchange",
    ]


def test_feeds_bucketed_by_account_are_joined_without_shuffle(
    spark, data_dir, tmp_path
):
    table_names = ("invoice_lines", "ledger_entries")
    for name in table_names:
        writer = read_table(spark, data_dir, name).write.bucketBy(4, *ACCOUNT_KEY)
        writer.saveAsTable(f"bucketed_{name}", path=str(tmp_path / name))
    audit = FeedAudit(*(spark.table(f"bucketed_{name}") for name in table_names))
    assert "Exchange" not in get_executed_plan(audit.matched)


@pytest.mark.parametrize("query", [records.export_results, workbooks.scan_sheet_rows])
def test_stored_rows_are_read_without_shuffle(spark, data_dir, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = get_executed_plan(query(spark, data_dir))
    assert not re.search("SortMergeJoin|ShuffledHashJoin|AQEShuffleRead local", plan)


@pytest.mark.parametrize(
    "query",
    [sheets.lines_truthy_policy, sheets.ledger_expected, sheets.ignored_ledger_amounts],
)
def test_cell_parsing_codegen_is_below_jit_method_size_limit(
    spark, data_dir, capsys, query
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("query", [sheets.lines_truthy_policy, sheets.ledger_expected])
def test_cells_are_projected_before_joined_rows_are_copied(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert re.findall("Coalesce|Generate|Join", plan)[:3] == [
        "Coalesce",
        "Generate",
        "Join",
    ]


def test_top_divergences_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(feeds.top_divergences(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_routing_does_not_read_workbook_content(spark, data_dir):
    routed_df = routing.route_files(
        inputs.load_workbooks(spark, data_dir).files, BUILT_IN
    )
    assert "content" not in get_executed_plan(
        routing.get_latest_file_per_slot(routed_df)
    )


def test_extra_suppliers_add_no_joins_or_scans(spark, data_dir):
    def count_joins_and_scans(registry: Registry) -> int:
        opened = open_all_files(
            inputs.load_cell_tables(spark, data_dir), registry, registry.names
        )
        plan = get_executed_plan(layout.detect_invoice_layout(opened.files, registry))
        return len(re.findall("Join |FileScan", plan))

    extra_suppliers = (
        replace(ZEFIRA_ODONTO, name=f"Nova {number}") for number in range(20)
    )
    assert (
        count_joins_and_scans(Registry(*BUILT_IN, *extra_suppliers))
        == count_joins_and_scans(BUILT_IN)
        == 3
    )
