"""Test the range coder and validate token files against the tokenizers library."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from paytally.llm import queries, range_coder
from paytally.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from paytally.llm.token_files import read_token_files, write_token_files
from paytally.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

RNG = np.random.default_rng(1)
TOKEN_STREAMS = {
    "one id": [7],
    "constant": [0] * (BLOCK_IDS + 1),
    "all different": range(2 * BLOCK_IDS),
    "wide": RNG.integers(0, 1 << 32, 5000),
    "skewed": RNG.zipf(1.3, 30_000) % 70_000,
    "two ids": RNG.integers(0, 2, BLOCK_IDS - 1),
    "surprise": [*[5] * 4000, *range(200)],
}


def bits_per_id(ids) -> float:
    return 8 * sum(map(len, encode_blocks(np.array(ids, np.uint32)))) / len(ids)


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_ids_round_trip(name):
    ids = np.array(TOKEN_STREAMS[name], np.uint32)
    assert decode_blocks(encode_blocks(ids)).tolist() == ids.tolist()


def test_blocks_encode_and_decode_independently(monkeypatch):
    ids = np.array(TOKEN_STREAMS["skewed"], np.uint32)
    blocks = encode_blocks(ids)
    third_block_ids = ids[2 * BLOCK_IDS : 3 * BLOCK_IDS]
    assert encode_blocks(third_block_ids) == [blocks[2]]
    assert decode_blocks([blocks[-1], blocks[2]]).tolist() == [
        *ids[7 * BLOCK_IDS :],
        *third_block_ids,
    ]
    monkeypatch.setattr(range_coder, "LANES", 5)
    assert decode_blocks(encode_blocks(ids)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    order0_ids = RNG.choice(64, BLOCK_IDS, p=[0.23] * 4 + [0.08 / 60] * 60)
    order1_ids = list(range(64)) * 64
    order2_ids = [0, 1]
    while len(order2_ids) < BLOCK_IDS:
        order2_ids.append((order2_ids[-1] + order2_ids[-2]) % 25)
    assert bits_per_id(RNG.choice(64, BLOCK_IDS)) > 6
    assert bits_per_id(order0_ids) < 3.5
    assert bits_per_id(order1_ids) < 1 and bits_per_id(order2_ids) < 1


def test_decoder_rejects_corrupt_and_truncated_blocks():
    [block] = encode_blocks(np.array(TOKEN_STREAMS["skewed"][:120], np.uint32))
    # Flip one bit per copy. Skip the last 8 bytes, which contain bits that no decoded ID depends on.
    offsets = range(len(block) - 8)
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in offsets
    ]
    for corrupt_block in [*flipped_blocks, b"", block[:11], block[:-12]]:
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupt_block])


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_long_and_duplicate_rows_round_trip_in_sorted_order(
    spark, tmp_path, name
):
    rng = Random(2)
    tokenizer_path = get_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 40) for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    rows += [rows[5], (rows[5][0], "the same id"), (None, "no id"), (None, None)]
    doc_ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "part", "ids", "start"
    )
    write_token_files(
        docs, f"{tmp_path}/a [b]", tokenizer_path, end_id=2, segment_ids=700
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(tokens), np.array(tokens, "<u4").tobytes())
        )
        offset += len(tokens)
    actual = read_token_files(spark, f"{tmp_path}/a [b]").collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected


def test_does_not_overwrite_existing_output(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(queries.WORD_TOKENIZER)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, ["a"]), str(tmp_path), tokenizer_path, end_id=2
        )


def test_sample_document_checksums_match_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for row in sorted(queries.read_corpus_table(spark, data_dir).collect()):
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, data_dir).collect()))
        == expected
    )
