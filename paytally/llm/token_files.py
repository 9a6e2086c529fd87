"""Read and write token ids as compressed, checksummed files ordered by document id.

The files are Parquet, so Spark commits the output directory as a whole on any file system. Each
row is a segment: several million token ids from complete documents, stored as ``range_coder``
blocks, along with each document's id and length. ``part`` is the range partition index, and
``offset`` is the segment's token offset within that partition.
"""

import json
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paytally.llm.arrays import (
    IS_ASCII_LETTER,
    MemoCache,
    to_python_list,
    build_byte_mask,
    to_byte_buffer,
    iter_chunk_slices,
    from_byte_buffer,
    lengths_to_offsets,
    split_words,
)
from paytally.llm.frames import broadcast_if_small
from paytally.llm.range_coder import BLOCK_IDS, LANES, decode_blocks, encode_blocks
from paytally.llm.tasks import WorkerCachedObject, sanitize_utf8
from paytally.operators.skew import get_shuffle_partitions
from paytally.sources.workspace import escape_glob, stage

SEGMENT_SCHEMA = (
    "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "blocks array<binary>"
)
_WORDS_PER_CALL = 512
_TOKENIZE_CHUNK_BYTES = 12 << 20
# Segments are large and already compressed, so disable compression and check sizes after each row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
}
# End-of-word suffix and pre-tokenizer regex of the public vocabulary that discards whitespace.
_WORD_END = "</w>"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    segment_ids: int = LANES * BLOCK_IDS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to a new directory in ``doc_id`` order.

    A null or empty text produces only ``end_id``, and long texts are never truncated. Null document
    ids sort first, ties are ordered by text, and duplicate rows are preserved. Other columns are
    ignored. An empty input produces a directory with no segments.
    """
    tokenizer = _WordTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    cached_tokenizer = WorkerCachedObject(docs.sparkSession, tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _TOKENIZE_CHUNK_BYTES):
                ids = cached_tokenizer.value.encode(
                    batch["text"][chunk].cast(pa.string())
                )
                keys = batch.select(["part", "doc_id"]).take(
                    np.arange(chunk.start, chunk.stop)
                )
                yield keys.append_column("ids", ids)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for documents in _rebatch_into_segments(tokenize(batches), segment_ids):
            yield (segment := _encode_segment(documents, offset, end_id))
            offset += segment["n_ids"][0].as_py()

    df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    # Include a text prefix in the partition key to avoid skew from null or duplicate document ids.
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(df), "doc_id", F.substring("text", 1, 16)
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "text")
    sorted_df = sorted_df.withColumns(
        {"part": F.spark_partition_id(), "text": sanitize_utf8()}
    )
    sorted_df.mapInArrow(encode_partition, SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. A corrupt block fails the read.
    """
    segments_df = spark.read.schema(SEGMENT_SCHEMA).parquet(escape_glob(input_dir))
    # An unpartitioned window is safe here because it only sees one row per write task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_sizes_df = segments_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    offsets_df = part_sizes_df.select(
        "part",
        F.coalesce(F.sum("n_ids").over(preceding_window), F.lit(0)).alias("base"),
    )
    joined_df = segments_df.join(broadcast_if_small(stage(offsets_df)), "part").select(
        (F.col("base") + F.col("offset")).alias("start"), "doc_ids", "lengths", "blocks"
    )
    return joined_df.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class _WordTokenizer:
    """A ``tokenizers`` wrapper that caches encodings per word when doing so gives the same ids."""

    def __init__(self, text: str) -> None:
        config = json.loads(text)
        self._tokenizer = Tokenizer.from_str(text)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(config)
        self._known = MemoCache(self._encode_words, max_bytes=1 << 26)
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(_WORD_END)
        ]
        self._ends_word = np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._is_stop = build_byte_mask(
            set(string.punctuation).difference(*self._special)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._encode_each(to_python_list(texts.fill_null("")))
        # Punctuation already ends a word, and splitting it off leaves far fewer distinct words.
        data, offsets = to_byte_buffer(self._folded(texts))
        boundaries = np.flatnonzero(self._is_stop[data[1:]])
        boundaries = boundaries[IS_ASCII_LETTER[data[boundaries]]] + 1
        spaced = from_byte_buffer(
            np.insert(data, boundaries, 0x20),
            offsets + np.searchsorted(boundaries, offsets),
        )
        words = split_words(spaced.view(pa.string()))
        return words.spell(self._known(words.distinct))

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters as the model does, unless a text may contain a special token."""
        lowered = pc.ascii_lower(texts)
        data = to_byte_buffer(lowered)[0].tobytes()
        return (
            texts
            if any(token.encode().lower() in data for token in self._special)
            else lowered
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        """Encode words, batching alphabetic ones since each has exactly one end-of-word token."""
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        alpha_words = to_python_list(distinct_words.filter(is_alpha))
        encoded = [self._encode_each(to_python_list(distinct_words.filter(~is_alpha)))]
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            words = alpha_words[start : start + _WORDS_PER_CALL]
            ids = self._encode_each([" ".join(words)]).values
            end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
            if len(end_offsets) == len(words):
                encoded.append(
                    pa.ListArray.from_arrays(
                        np.append(0, end_offsets).astype(np.int32), ids
                    )
                )
            else:
                encoded.append(self._encode_each(words))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether a tokenizer is known to be case-insensitive and encode words independently."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    allowed_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    expected_split = dict(
        type="Split", pattern={"Regex": _WORD_PATTERN}, behavior="Removed", invert=True
    )
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer_steps = normalizer.get("normalizers", [normalizer])
    return (
        all(step in allowed_normalizers for step in normalizer_steps)
        and {"type": "Lowercase"} in normalizer_steps
        and first_step == expected_split
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def _rebatch_into_segments(
    batches: Iterable[pa.RecordBatch], max_ids: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents to at most ``max_ids`` ids each. A longer document gets its own batch."""
    buffered, remaining_capacity = [], max_ids
    for batch in batches:
        while len(batch):
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            num_docs = max(
                np.searchsorted(end_offsets, remaining_capacity, "right"),
                0 if buffered else 1,
            )
            buffered.append(batch[:num_docs])
            remaining_capacity -= end_offsets[num_docs - 1]
            if len(batch := batch[num_docs:]):
                segment = pa.concat_batches(buffered)
                buffered = []
                remaining_capacity = max_ids
                yield segment
    if buffered:
        yield pa.concat_batches(buffered)


def _encode_segment(
    documents: pa.RecordBatch, offset: int, end_id: int
) -> pa.RecordBatch:
    lengths = documents["ids"].value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(documents["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id)

    def as_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "part": documents["part"][:1],
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": as_list(documents["doc_id"]),
            "lengths": as_list(pa.array(lengths + 1)),
            "blocks": as_list(pa.array(encode_blocks(ids), pa.binary())),
        }
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            ids = decode_blocks(to_python_list(blocks.values))
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(
                    f"A segment lists {offsets[-1]} ids but holds {len(ids)}"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": from_byte_buffer(ids.view(np.uint8), 4 * offsets),
                }
            )
