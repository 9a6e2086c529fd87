"""Test algorithms that avoid data skew and all-pairs comparisons against brute force."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paytally.operators import identity
from paytally.operators import layout_families as families
from paytally.operators.components import connected_components
from paytally.operators.identity import suggest_id_matches
from paytally.operators.layout_families import cluster_layouts
from paytally.operators.ordering import (
    forward_fill,
    add_part_number,
    add_row_number,
    add_running_total,
)
from paytally.operators.skew import skew_safe_outer_join
from paytally.queries import feeds, quality_sql
from tests.builders import write_tables
from tests.support import assert_same_rows, to_multiset, run_sql, settings


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def test_running_totals_continue_across_partitions(spark, many_partitions):
    rng = Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), key, rng.randint(0, 9))
        for key in range(900)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g int, key int, weight int"
    )
    expected_df = df.withColumn(
        "sum", F.sum("weight").over(Window.partitionBy("g").orderBy("key"))
    )
    assert_same_rows(
        add_running_total(df, ["g"], ["key"], F.col("weight"), "sum"), expected_df
    )


def test_duplicate_rows_get_consecutive_row_numbers(spark, many_partitions):
    rows = [(1, None)] * 3 + [(1, "same")] * 500 + [(1, "z"), (2, "same")]
    numbered_df = add_row_number(
        spark.createDataFrame(rows, "g int, key string"), ["g"], ["key"]
    )
    expected = [
        (*row, row_number) for row_number, row in enumerate(rows[:-1], start=1)
    ] + [(2, "same", 1)]
    assert to_multiset(numbered_df) == Counter(expected)


def test_only_large_groups_are_split_into_parts(spark):
    rows = [
        (1, None),
        *((1, key) for key in range(24)),
        *((2, key) for key in range(10)),
    ]
    numbered_df = add_part_number(
        spark.createDataFrame(rows[::-1], "g int, key int"), ["g"], ["key"], 10
    )
    parts = [1] * 10 + [2] * 10 + [3] * 5 + [1] * 10
    assert to_multiset(numbered_df) == Counter(
        (*row, part) for row, part in zip(rows, parts)
    )


def test_forward_fill_continues_across_all_null_slices(spark):
    rng = Random(2)
    positions = [(group, pos) for group in (1, 2) for pos in range(0, 400, 3)]
    rows = [
        (group, pos, pos if rng.random() < 0.04 else None) for group, pos in positions
    ]
    df = spark.createDataFrame(rows, "g int, at int, value int")
    expected_df = df.withColumn(
        "value", F.max("value").over(Window.partitionBy("g").orderBy("at"))
    )
    assert_same_rows(forward_fill(df, ["g"], "at", "value", slice_rows=10), expected_df)


def test_skew_safe_outer_join_matches_full_outer_join(spark):
    keys = [1] * 50 + [2] * 50 + [None] * 50 + [3, 4, 4]
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "row int, k int")
    totals_df = spark.createDataFrame(
        [(1, "a"), (4, "b"), (5, "c")], "k int, total string"
    )
    joined_df = skew_safe_outer_join(skewed_df, totals_df, ["k"], crowded_rows=10)
    assert_same_rows(joined_df, skewed_df.join(totals_df, ["k"], "full"))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(-200, 200), 400)
    graphs = {
        "chain": list(zip(chain, chain[1:])),
        "hub": [(150, node) for node in range(300)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] * 2,
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "g string, node int, other int")
    actual_df = connected_components(edges_df, ["g"])
    assert to_multiset(actual_df) == Counter(
        (name, node, min(component))
        for name, edges in graphs.items()
        for node, component in find_connected_components(
            range(-200, 300), edges
        ).items()
        if len(component) > 1
    )


@pytest.mark.parametrize("direct", [0, 40, 10_000])
def test_indexed_and_direct_id_matching_agree(spark, tmp_path, monkeypatch, direct):
    monkeypatch.setattr("paytally.operators.identity._COMPARISONS_PER_SALT", 1000)
    rng = Random(4)
    ids = rng.sample(range(-30, 9000), 400) + [777_777, 88_888]
    rng.shuffle(ids)

    def sample_amount() -> Decimal:
        return (
            10
            + Decimal(rng.choice([0, 0, 0, 1, 50_000, 50_001, 100_000, 150_000]))
            / 10**6
        )

    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            {"matricula": employee_id, "desconto": sample_amount()}
            for employee_id in ids[:200]
        ],
        ledger_entries=[
            {"matricula": employee_id, "desconto_esperado": sample_amount()}
            for employee_id in ids[200:] + ids[340:] * 2
        ],
    )
    actual_df = suggest_id_matches(feeds.reconcile(spark, data_dir), direct=direct)
    assert_same_rows(actual_df, run_sql(data_dir, quality_sql.SUGGEST_ID_MATCHES))


def test_id_matching_scales_linearly_for_renumbered_invoice(
    spark, tmp_path_factory, monkeypatch
):
    comparison_counts = Counter()
    original_nearest = identity._nearest

    def spy_nearest(*pair_dfs):
        comparison_counts[size] += sum(df.count() for df in pair_dfs)
        return original_nearest(*pair_dfs)

    monkeypatch.setattr(identity, "_nearest", spy_nearest)
    for size in (1000, 2000):
        billed_ids = Random(size).sample(range(10**10, 10**11), size)
        data_dir = write_tables(
            tmp_path_factory.mktemp("renumbered"),
            invoice_lines=[
                {"matricula": employee_id, "desconto": 10} for employee_id in billed_ids
            ],
            ledger_entries=[
                {"matricula": n + 1, "desconto_esperado": 10} for n in range(size)
            ],
        )
        actual_df = suggest_id_matches(feeds.reconcile(spark, data_dir))
        assert_same_rows(actual_df, run_sql(data_dir, quality_sql.SUGGEST_ID_MATCHES))
    assert comparison_counts[2000] < 2.5 * comparison_counts[1000] < 2.5 * 300_000


def test_cluster_layouts_prunes_most_pairs_of_wide_overlapping_headers(
    spark, monkeypatch
):
    comparison_counts = []
    original_similar = families._similar

    def spy_similar(pairs_df, *args):
        comparison_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(families, "_similar", spy_similar)
    rng = Random(6)
    headers = [frozenset(rng.sample(range(40), 30)) for _ in range(1000)]
    pairs = list(combinations(range(1000), 2))
    edges = [(src, dst) for src, dst in pairs if len(headers[src] & headers[dst]) >= 28]
    rows = [
        (file_id, "A", 0, [f"h{n}" for n in header])
        for file_id, header in enumerate(headers)
    ]
    schema = "file_id long, fornecedor string, header_row int, headings array<string>"
    actual_df = cluster_layouts(spark.createDataFrame(rows, schema)).select(
        "file_id", "family_id"
    )
    expected = find_connected_components(range(1000), edges)
    assert edges and to_multiset(actual_df) == Counter(
        (file_id, min(cluster)) for file_id, cluster in expected.items()
    )
    assert sum(comparison_counts) < len(pairs) / 8


@pytest.mark.parametrize("similarity", [Fraction("0.85"), Fraction("0.7")])
def test_cluster_layouts_matches_brute_force_for_narrow_and_wide_headers(
    spark, similarity
):
    rng = Random(5)
    files = {}
    for width in (1, 3, 6, 7, 13, 17, 20, 23, 40, 90):
        for _ in range(30):
            base_ids = rng.sample(range(width), width - rng.randint(0, width // 7))
            extra_ids = rng.sample(range(100, 130), rng.randint(0, 1 + width // 6))
            extra_ids += [-len(files)] * rng.randint(0, 1)
            files[len(files)] = rng.choice("AB"), frozenset(
                f"h{n}" for n in base_ids + extra_ids
            )
    edges = [
        (src, dst)
        for (src, (src_supplier, a)), (dst, (dst_supplier, b)) in combinations(
            files.items(), 2
        )
        if src_supplier == dst_supplier and len(a & b) >= similarity * len(a | b)
    ]
    rows = [
        (file_id, supplier, 0, [*headings, "", None])
        for file_id, (supplier, headings) in files.items()
    ]
    schema = "file_id long, fornecedor string, header_row int, headings array<string>"
    layouts_df = spark.createDataFrame([*rows, (-1, "A", None, None)], schema)
    assert to_multiset(cluster_layouts(layouts_df, similarity)) == Counter(
        (
            file_id,
            files[file_id][0],
            min(cluster),
            len(cluster),
            len({files[member] for member in cluster}),
        )
        for file_id, cluster in find_connected_components(files, edges).items()
    )
