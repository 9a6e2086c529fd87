"""Test benchmark contamination detection and removal against hand-computed results."""

import re
from collections import Counter
from random import Random

import pytest

from paytally.llm import decontamination, frames
from paytally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_executed_plan, settings

BENCHMARK_ITEMS = [
    (10, "One two three four five"),
    (9, "two, three: FOUR"),
    (9, "two, three: FOUR"),
    (3, "Été"),
    (None, "no name"),
    (4, "..."),
    (5, None),
]
# Input text -> (word count, matched word positions, matched item IDs, text after span removal).
CASES = {
    "(Zero) one_TWO three-four! Six.": (6, [1, 2, 3, 4], ["10", "9"], "(Zero) Six."),
    "one two four five": (4, [], [], "one two four five"),
    "three four five three four five": (6, [0, 1, 2, 3, 4, 5], ["10"], ""),
    "été Été Étés 😀": (4, [1], ["3"], "été Étés 😀"),
    " No name": (2, [0, 1], [], " "),
    "": (0, [], [], ""),
    None: (0, [], [], None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id bigint, text string"
    ).coalesce(1)


@pytest.fixture(scope="module")
def docs(spark):
    texts = list(CASES) * 2
    return with_conflicting_columns(
        create_documents_df(spark, texts, ids=[1, 1, None, None, 2, 3, 4] * 2),
        "hit_words",
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_finds_contamination_with_and_without_broadcast(
    spark, docs, benchmark, monkeypatch, max_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            docs.withColumn("case", docs.text), benchmark, window=3
        )
        assert ("Broadcast" in get_executed_plan(result_df)) == bool(max_bytes)
        match_plan = get_executed_plan(
            decontamination._find_ngram_matches(docs, benchmark, 3)
        )
    [join_strategy] = re.findall(r"(\w+Join).*passage", match_plan)
    assert join_strategy == ("BroadcastHashJoin" if max_bytes else "SortMergeJoin")
    rows = result_df.collect()
    assert len(rows) == 2 * len(CASES)
    assert all(
        (row.n_words, row.hit_words, row.item_ids) == CASES[row.case][:3]
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_removes_contaminated_documents_or_spans(docs, benchmark):
    uncontaminated_df = drop_contaminated(docs, benchmark, window=3)
    spans_removed_df = remove_contaminated_spans(docs, benchmark, window=3)
    assert uncontaminated_df.columns == spans_removed_df.columns == docs.columns
    assert Counter(row.text for row in uncontaminated_df.collect()) == {
        "one two four five": 2,
        "": 2,
        None: 2,
    }
    expected_texts = [case[-1] for case in CASES.values()]
    assert Counter(row.text for row in spans_removed_df.collect()) == Counter(
        expected_texts * 2
    )


@pytest.mark.parametrize("max_bytes, slots", [(1 << 20, 1 << 17), (0, 3)])
def test_matches_brute_force_for_all_item_lengths(spark, monkeypatch, max_bytes, slots):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(decontamination, "_OPENING_SLOTS", slots)
    rng = Random(slots)
    items = [generate_words(rng, length) for length in range(1, 16) for _ in range(3)]
    texts = [generate_words(rng, rng.randint(0, 30)) for _ in range(150)]
    for text in texts:
        pos, item = rng.randint(0, len(text)), rng.choice(items)
        text[pos:pos] = item[rng.randint(0, 1) : len(item) - rng.randint(0, 1)]

    def find_hits_brute_force(text: list[str]) -> tuple[list[int], list[str]]:
        hits = {
            (pos + offset, str(item_id))
            for item_id, item in enumerate(items)
            for ngram in (
                item[start : start + 10] for start in range(max(len(item) - 9, 1))
            )
            for pos in range(len(text))
            if text[pos : pos + len(ngram)] == ngram
            for offset in range(len(ngram))
        }
        return sorted({pos for pos, _ in hits}), sorted(
            {item_id for _, item_id in hits}
        )

    benchmark = create_documents_df(spark, map(" ".join, items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    rows = sorted(
        find_contamination(
            create_documents_df(spark, map(" ".join, texts)), benchmark
        ).collect()
    )
    assert [(row.hit_words, row.item_ids) for row in rows] == list(
        map(find_hits_brute_force, texts)
    )


def test_short_items_do_not_inflate_candidate_ngram_count(spark):
    items = [(length, "rare " * length) for length in range(1, 10)] + [
        (0, "common " * 10)
    ]
    benchmark_ngrams = decontamination._build_benchmark_ngrams(
        spark.createDataFrame(items, ["item_id", "text"]), 10
    )
    docs = create_documents_df(spark, ["rare " + "common other " * 500])
    assert (
        decontamination._build_candidate_ngrams(docs, benchmark_ngrams).count()
        == 9 + 500
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_handles_long_document_with_many_hits(spark, benchmark, monkeypatch, max_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
    docs = create_documents_df(spark, ["two three four six " * 100_000])
    [row] = find_contamination(docs, benchmark, window=3).collect()
    assert (row.n_words, len(row.hit_words), row.hit_words[-1]) == (
        400_000,
        300_000,
        399_998,
    )


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert (
        drop_contaminated(
            create_documents_df(spark, EDGE_CASE_TEXTS), benchmark.limit(0)
        ).count()
        == 11
    )
