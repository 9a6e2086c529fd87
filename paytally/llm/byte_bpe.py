"""Byte-level BPE encoding and decoding, with merges applied to many words at once.

Instead of repeatedly scanning each word for its best pair, the distinct words in a chunk of the
corpus are stored in one linked list. An inverted index maps each mergeable pair to its positions.
Merges are applied in rank order, and each merge indexes only the two new pairs that it forms with
its neighbours. Each worker caches the words it has encoded, so the corpus is read once and never
shuffled.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import (
    IS_ASCII_LETTER,
    MemoCache,
    Words,
    to_python_list,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    run_start_mask,
)
from paytally.llm.frames import with_struct_fields
from paytally.llm.tasks import WorkerCachedObject, limit_arrow_batch_size, map_texts
from paytally.llm.vocabulary import read_tokens

# Pre-tokenization pattern of the public 50k rank files. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible lead bytes of a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_REPLAY_BYTES = 1 << 22
_TOMBSTONE = -1


def encode_texts(
    docs_df: DataFrame, ranks_path: str, decode: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, using a BPE-trained ``.tiktoken`` rank file.

    If ``decode`` is set, also add ``decoded``, the ids decoded back to bytes. Special token strings
    are treated as ordinary text. Null or empty text produces no ids, and long text is not
    truncated. When identical pairs overlap, the leftmost is merged. Duplicate rows and other
    columns pass through.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    codec = WorkerCachedObject(
        docs_df.sparkSession, BytePairCodec(read_tokens(ranks_path))
    )

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"ids": codec.value.encode(texts)}
        if decode:
            fields["decoded"] = codec.value.decode(fields["ids"])
        return pa.StructArray.from_arrays(fields.values(), fields)

    output_schema = "ids array<int>" + ", decoded binary" * decode
    return with_struct_fields(docs_df, map_texts(encode, output_schema, _REPLAY_BYTES))


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids``. Nulls decode as empty; unknown ids raise an error."""
    codec = WorkerCachedObject(df.sparkSession, BytePairCodec(read_tokens(ranks_path)))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(codec.value.decode, batches)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


class BytePairCodec:
    """BPE encoder and decoder for one vocabulary. A token's rank is its id."""

    def __init__(self, tokens: list[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            _pack_pair(ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for rank, token in enumerate(tokens)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _TOMBSTONE], np.int32)
        self._known = MemoCache(self._encode_spans)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        spans = _split_spans(texts)
        return spans.spell(self._known(spans.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = to_byte_buffer(self._tokens.take(ids.flatten()))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return from_byte_buffer(data, offsets[lengths_to_offsets(lengths)])

    def _encode_spans(self, spans: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        matches = []
        offsets = [0]
        for span in to_python_list(spans.cast(pa.string())):
            matches += pretokenize(span)
            offsets.append(len(matches))
        encoded = pa.array(matches, pa.string()).dictionary_encode()
        words = Words(encoded.dictionary, encoded.indices.to_numpy(), np.array(offsets))
        return words.spell(self._replay(words.distinct))

    def _replay(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        # Insert a sentinel before and after each word. Sentinels never form a mergeable pair.
        tokens = np.insert(self._byte_ids[data], offsets, _TOMBSTONE)
        sentinel_positions = offsets + np.arange(len(offsets))
        prev_pos = np.arange(len(tokens)) - 1
        next_pos = np.arange(len(tokens)) + 1
        pair_index = _PairIndex(len(tokens))

        def index_pairs(left_positions: np.ndarray) -> None:
            pairs = _pack_pair(tokens[left_positions], tokens[next_pos[left_positions]])
            pair_index.add(left_positions, self._merged[self._pairs.get_indexer(pairs)])

        index_pairs(np.arange(len(tokens) - 1))
        for rank, left_positions in pair_index.in_rank_order():
            left_positions = _drop_overlapping_pairs(
                left_positions, next_pos[left_positions]
            )
            right_positions = next_pos[left_positions]
            tokens[left_positions], tokens[right_positions] = rank, _TOMBSTONE
            pair_index.remove(right_positions)
            next_pos[left_positions] = next_pos[right_positions]
            prev_pos[next_pos[left_positions]] = left_positions
            index_pairs(np.concatenate([prev_pos[left_positions], left_positions]))
        live_positions = np.flatnonzero(tokens != _TOMBSTONE)
        word_offsets = np.searchsorted(live_positions, sentinel_positions).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            word_offsets, tokens[live_positions].astype(np.int32)
        )


class _PairIndex:
    """Inverted index from each pair, keyed by merge rank, to the positions of its left token."""

    def __init__(self, size: int) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._rank_at = np.full(size, _TOMBSTONE, np.int32)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index positions under their new merge ranks, invalidating their previous entries."""
        self._rank_at[positions] = ranks
        is_mergeable = ranks != _TOMBSTONE
        entries = np.sort(
            _pack_pair(ranks[is_mergeable].astype(np.int64), positions[is_mergeable])
        )
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(run_start_mask(ranks))
        bounds = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), bounds):
            if rank not in self._positions:
                heapq.heappush(self._due, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def remove(self, positions: np.ndarray) -> None:
        """Invalidate the entries at the given positions."""
        self._rank_at[positions] = _TOMBSTONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until the index is empty."""
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._positions.pop(rank))
            if len(
                valid_positions := np.sort(
                    candidates[self._rank_at[candidates] == rank]
                )
            ):
                yield rank, valid_positions[run_start_mask(valid_positions)]


def _pack_pair(left, right):
    return left << 32 | right


def _drop_overlapping_pairs(
    left_positions: np.ndarray, right_positions: np.ndarray
) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    overlaps = left_positions[1:] == right_positions[:-1]
    if not overlaps.any():
        return left_positions
    indices = np.arange(len(left_positions))
    run_starts = np.maximum.accumulate(np.where(np.r_[False, overlaps], 0, indices))
    return left_positions[(indices - run_starts) % 2 == 0]


def _split_spans(texts: pa.Array) -> Words:
    """Split texts at guaranteed match boundaries, so the regex runs once per distinct span.

    Boundaries fall before a space not followed by whitespace, and where ASCII letters are followed
    by an ASCII non-letter.
    """
    data, offsets = to_byte_buffer(texts)
    space_positions = np.flatnonzero(data[:-1] == 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = IS_ASCII_LETTER[data]
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[
        space_positions[~_IS_WHITESPACE_LEAD_BYTE[data[space_positions + 1]]]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_byte_buffer(data, boundaries).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
