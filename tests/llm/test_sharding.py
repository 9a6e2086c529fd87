"""Test that shards are balanced, cover every document and group similar documents together."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq

from paytally.llm.sharding import assign_shards, with_size_and_hash, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_balanced_despite_data_skew(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(5, 60)) for _ in range(700)] * 2 + [
        "hot " * 50
    ] * 700
    sources = [rng.choice(["big", "big", "small", None]) for _ in texts]
    docs = with_size_and_hash(create_documents_df(spark, texts, source=sources))
    shards = group_by_shard(assign_shards(docs, shards=7).collect())

    shard_sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert list(shards) == list(range(7)) and max(shard_sizes) < 1.03 * min(shard_sizes)
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(2100)
    )
    shards_per_text = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "hot " * 50
    ]


def test_splits_at_weighted_median_of_widest_dimension(spark):
    texts = [letter * length for letter in "ab" for length in range(100)]
    docs = with_size_and_hash(
        create_documents_df(spark, texts[1:], lang=["en"] * 99 + ["de"] * 100)
    )
    shards = group_by_shard(
        assign_shards(docs.repartition(5), target_bytes=2600).collect()
    ).values()
    assert all(len({row.lang for row in rows}) == 1 for rows in shards)
    # Sizes 1 to 71 sum to 2,556, the cumulative sum closest to half of 5,050.
    assert [rows[-1].size for rows in shards] == [71, 100, 71, 100]


def test_assigns_shards_to_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "é" * 2_000_000]
    docs = create_documents_df(
        spark, texts, ids=[None] * len(texts), lang=None, source=None
    )
    rows = assign_shards(
        with_size_and_hash(with_conflicting_columns(docs, "shard", "slot", "size")), 4
    ).collect()
    assert set(group_by_shard(rows)) <= {0, 1, 2, 3}
    expected = ((text, len((text or "").encode()) + 1) for text in texts)
    assert Counter((row.text, row.size) for row in rows) == Counter(expected)
    assert_conflicting_columns_preserved(rows)


def test_identical_rows_are_split_evenly_across_files(spark, tmp_path):
    write_shards(
        create_documents_df(spark, ["same"] * 100, ids=[1] * 100),
        f"{tmp_path}/out",
        shards=2,
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(50))
    ] * 2
