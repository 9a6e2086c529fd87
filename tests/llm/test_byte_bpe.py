"""Test byte-level BPE encoding against tiktoken, and encode/decode round trips."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paytally.llm import queries
from paytally.llm.arrays import MemoCache
from paytally.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from paytally.llm.vocabulary import read_tokens, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return get_tokenizer_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def codec(ranks_path) -> BytePairCodec:
    return BytePairCodec(read_tokens(ranks_path))


@pytest.fixture(scope="module")
def expected(ranks_path):
    ranks = {token: rank for rank, token in enumerate(read_tokens(ranks_path))}
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("aest'lr  \n\t.1=é  \u0085\x1c—😀", max_size=40), min_size=1))
def test_matches_tiktoken_on_whitespace_contractions_and_symbols(
    codec, expected, texts
):
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_matches_tiktoken_on_single_and_concatenated_tokens(
    codec, expected, ranks_path
):
    tokens = [token.decode(errors="ignore") for token in read_tokens(ranks_path)]
    rng = Random(1)
    texts = tokens + [
        "".join(rng.choices(tokens, k=4)).replace(" ", "") for _ in range(5000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_overlapping_pairs_merge_from_the_left(codec, expected):
    texts = [
        unit * count
        for unit in ("a", "-", " ", "\n", "0", "ha")
        for count in range(1, 70)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_memo_cache_returns_correct_results_after_eviction():
    cache = MemoCache(
        lambda words: pa.array([word.as_py().upper() for word in words]), max_bytes=200
    )
    for start in range(0, 200, 7):
        keys = [f"w{i}" for i in range(start, start + 20)]
        assert cache(pa.array(keys)).to_pylist() == [word.upper() for word in keys]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, expected, ranks_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(Random(2), 700_000),
        "z" * 20_000,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[None] * len(texts)), "ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs, ranks_path), ranks_path).toArrow().to_pylist()
    assert [row["ids"] for row in rows] == list(map(expected, texts))
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]
    assert_conflicting_columns_preserved(rows)


def test_null_ids_decode_to_empty_bytes(spark, ranks_path):
    df = spark.createDataFrame([(None,), ([64, None, 65],), ([],)], "ids array<int>")
    assert [row.decoded for row in decode_ids(df, ranks_path).collect()] == [
        b"",
        b"ab",
        b"",
    ]


def test_sample_document_digests_match_reference(spark, data_root, expected):
    data_dir = str(data_root / "sf0.001")
    texts_by_id = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    for doc_id, *digests in queries.byte_bpe_round_trip(spark, data_dir).collect():
        text = texts_by_id.pop(doc_id)
        hash_inputs = (" ".join(map(str, expected(text))), text)
        assert digests == [
            len(expected(text)),
            *(sha256(x.encode()).hexdigest() for x in hash_inputs),
        ]
    assert not texts_by_id
