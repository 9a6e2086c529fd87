"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from paytally.llm import jaccard_blocks
from paytally.llm.arrays import lengths_to_offsets
from paytally.llm.divide_skip import InvertedIndex
from paytally.llm.jaccard_blocks import SimilarityConfig
from paytally.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def generate_near_duplicate_texts(rng: Random) -> list[str | None]:
    """Generate exact duplicates, near-duplicate stars and chains, and texts sharing a long passage."""
    texts = list(EDGE_CASE_TEXTS) * 2
    shared_passage = generate_words(rng, 40)
    for length in (1, 3, 5, 9, 20, 45, 60, 150, 300, 400):
        base = generate_words(rng, length)
        for i in range(40):
            variant = list(base)
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(variant))
                variant[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            texts.append(rng.choice([str, str.upper])(rng.choice(" \n").join(variant)))
            base = variant if i % 3 == 0 else base
    texts += [
        " ".join(shared_passage + generate_words(rng, rng.randint(0, 12)))
        for _ in range(60)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("percent, stride", [(30, 1), (60, 7), (85, 1024), (100, 2)])
def test_divide_skip_matches_brute_force(monkeypatch, percent, stride):
    monkeypatch.setattr("paytally.llm.divide_skip._STRIDE", stride)
    rng = Random(percent)
    samples = (rng.sample(range(24), rng.randint(1, 24)) for _ in range(150))
    token_sets = sorted(map(frozenset, samples), key=len)
    tokens = np.array([token for token_set in token_sets for token in token_set])
    index = InvertedIndex(
        tokens, lengths_to_offsets([len(token_set) for token_set in token_sets])
    )
    for query_id, query_set in enumerate(token_sets):
        matches = index.probe_long_lists(index.merge_short_lists(query_id, percent))
        assert matches.tolist() == [
            i
            for i in range(query_id)
            if meets_jaccard_threshold(query_set, token_sets[i], percent)
        ]


@pytest.mark.parametrize(
    "similarity, slice_sets, common",
    [(SimilarityConfig(4, 85), 12, 500), (SimilarityConfig(2, 60), 999, 0)],
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, similarity, slice_sets, common
):
    monkeypatch.setattr(jaccard_blocks, "MAX_COMMON_SHINGLES", common)
    monkeypatch.setattr(jaccard_blocks, "_COMMON_FROM", 10)
    monkeypatch.setattr(jaccard_blocks, "_SHINGLES_PER_BUCKET", 3000)
    texts = generate_near_duplicate_texts(Random(slice_sets))
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    component_ids, links = list(class_ids), Counter()
    for left, right in combinations(sorted(set(class_ids)), 2):
        if meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], similarity.percent
        ):
            links[left, right] = 1
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]

    join = JaccardJoin(
        create_documents_df(spark, texts).coalesce(2), similarity, slice_sets
    )
    expected = zip(range(len(texts)), map(len, shingle_sets), class_ids, component_ids)
    assert to_multiset(join.components()) == Counter(expected)
    assert to_multiset(join.links()) == links and len(links) > 500


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    def build_text(start: int, stop: int) -> str:
        return " ".join(f"w{i}" for i in range(start, stop))

    expected = [
        (1, build_text(0, 14)),
        (3, build_text(1, 15) + " x"),
        (4, build_text(20, 40)),
        (4, build_text(50, 70)),
    ]
    expected += [
        (None, build_text(80, 99)),
        (7, build_text(100, 200_000)),
        (5, None),
        (5, None),
        (6, ""),
    ]
    row_at_threshold = (2, build_text(0, 12))
    duplicates = [
        row_at_threshold,
        expected[2],
        (None, build_text(50, 70)),
        expected[4],
        (8, build_text(9000, 200_000)),
    ]
    ids, texts = zip(*expected, *duplicates)
    docs = with_conflicting_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = JaccardJoin(docs).deduplicated()
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert_conflicting_columns_preserved(rows)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base = generate_words(Random(1), 100)
    tile_sizes = []
    original_search = JaccardJoin._search

    def search_spy(self, tiles, **options):
        tile_sizes.extend(row[1] for row in tiles.groupBy("tile").count().collect())
        return original_search(self, tiles, **options)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    texts = [" ".join([*base, f"end{i}"]) for i in range(2000)]
    components_df = JaccardJoin(
        create_documents_df(spark, texts), slice_sets=50
    ).components()
    assert to_multiset(components_df.select("component_id")) == {(0,): 2000}
    assert max(tile_sizes) < 100 and sum(tile_sizes) <= 2 * len(texts)
