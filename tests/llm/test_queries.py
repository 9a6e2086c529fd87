"""Test the predefined corpus queries and the end-to-end pipeline."""

import html
import inspect
import re
import zlib
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from paytally.llm import queries, queries_sql
from paytally.llm.byte_bpe import decode_ids
from paytally.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect

TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES = [
    member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
]


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        df = queries.read_corpus_table(spark, sample_dir, name)
        df.limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with connect(sample_dir) as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)


def test_quality_rules_agree_with_sample_labels(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    result_df = queries.quality_rule_results(spark, sample_dir).where("NOT base_failed")
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in result_df.join(labels_df, "doc_id").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_sample_shards_are_balanced(spark, sample_dir):
    texts_by_id = dict(
        queries.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    shard_sizes = Counter()
    for row in queries.balanced_shards(spark, sample_dir).collect():
        text_bytes = texts_by_id.pop(row.doc_id).encode()
        assert row[1:4] == (len(text_bytes) + 1, zlib.crc32(text_bytes), "bytes")
        shard_sizes[row.shard] += row.size
    assert not texts_by_id and sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.15 * shard_sizes.total() / 16


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page_html, re.DOTALL)[0]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = queries.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (*row[:2], extract_article(row.html), len(extract_article(row.html)))
        for row in sorted(pages)
    ]
    assert (
        sorted(map(tuple, queries.page_main_texts(spark, sample_dir).collect()))
        == expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 120) for _ in range(60)]
    benchmark_text = generate_text(rng, 20)
    # The email address is synthetic.
    pii_text = f"{generate_text(rng, 50)} ann@example.com"
    low_quality_texts = [
        generate_text(rng, 80).replace(" ", "$$$ "),
        "again " * 50,
        *EDGE_CASE_TEXTS,
    ]
    duplicates = [clean_texts[0], clean_texts[1] + " and more"]
    contaminated_text = f"{generate_text(rng, 50)} {benchmark_text.title()}"
    docs = create_documents_df(
        spark,
        [*clean_texts, pii_text, *low_quality_texts, *duplicates, contaminated_text],
    )
    docs = with_conflicting_columns(docs.union(docs.where("doc_id = 5")))
    docs.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = sorted(
        decode_ids(tokens_df, get_tokenizer_path(queries.BYTE_RANKS)).collect()
    )
    expected = [*clean_texts, pii_text.replace("ann@example.com", "[EMAIL]")]
    assert [(row.doc_id, row.decoded.decode()) for row in rows] == list(
        enumerate(expected)
    )
    assert [row.n_chars for row in rows] == list(map(len, expected))
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_long_and_duplicate_rows(
    spark, sample_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(2), 150_000)] * 2
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None] * 24, lang=None, source=None)
    )
    result_df = stage(spark, docs, sample_dir)
    rows = result_df.drop("text", "ids").collect()
    # Only the long text meets the minimum word count; the three texts with no words are never deduplicated.
    assert len(rows) == {"quality_rules": 2, "near_duplicates": 15}.get(name, 24)
    assert result_df.columns == docs.columns or name == "byte_bpe"
    assert_conflicting_columns_preserved(rows)
