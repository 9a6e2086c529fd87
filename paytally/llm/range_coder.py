"""An adaptive context-mixing range coder for token ids.

Ids are encoded in blocks. Each block starts from a fresh model and includes a checksum, so it can
be decoded and verified independently. This also lets numpy vectorize across blocks, one per lane.

Block layout (little-endian): id count (2 bytes), alphabet size (2), bytes per alphabet entry (1),
CRC-32 of the ids as 4-byte integers (4), the alphabet in order of first occurrence, and the range
coder's 4-byte output words. Each id is encoded as a symbol, which is its 1-based index in the
alphabet.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

BLOCK_IDS = 4096
LANES = 2048

_HEADER = "<HHBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_PROBABILITY_BITS = 20
_TOTAL = 1 << _PROBABILITY_BITS
# Cap the higher-order weights so that every order-0 count keeps a nonzero probability.
_MAX_WEIGHT = _TOTAL - 4 * BLOCK_IDS
_ADAPTATION_SHIFT = 5
_CONTEXT_SLOTS = 1024
_FULL_RANGE, _LEAST_RANGE = 1 << 62, 1 << 30


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum verification."""


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode unsigned 32-bit ids in blocks of ``BLOCK_IDS``. The last block may be shorter."""
    batch_size = LANES * BLOCK_IDS
    return [
        block
        for i in range(0, len(ids), batch_size)
        for block in _encode(ids[i : i + batch_size])
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any sequence of blocks and concatenate their ids."""
    batches = (_decode(blocks[i : i + LANES]) for i in range(0, len(blocks), LANES))
    return np.concatenate(
        [np.empty(0, "<u4"), *(ids for batch in batches for ids in batch)]
    )


class _ContextMixer:
    """Model each lane's next-symbol probability as a weighted sum of three predictions.

    The order-2 and order-1 models predict the symbol that last followed their context. The order-0
    model uses symbol frequencies and reserves an escape probability for the next unseen symbol.
    The weights adapt to each order's recent hit rate, conditioned on whether order 2 has a
    prediction and whether order 1 agrees with it.
    """

    def __init__(self, history: np.ndarray, invertible: bool) -> None:
        self._history = history
        self._invertible = invertible
        num_lanes = history.shape[1]
        self._lane = np.arange(num_lanes)
        # In two-row arrays, row 0 is order 1 and row 1 is order 2.
        self._followers = np.zeros(2 * num_lanes * _CONTEXT_SLOTS, np.int16)
        self._rows = np.arange(2 * num_lanes).reshape(2, num_lanes) * _CONTEXT_SLOTS
        self._contexts = np.zeros((2, num_lanes), np.int16)
        self._weight_table = np.zeros(8 * num_lanes, np.int32)
        self._weight_rows = np.arange(2 * num_lanes).reshape(2, num_lanes) * 4
        self._unused = np.ones(num_lanes, np.int16)
        self._seen = np.zeros((num_lanes, BLOCK_IDS + 2), np.int16)
        self._counted = self._recount_at = 0

    def predict(self, step: int) -> None:
        """Compute the probability distribution for the symbol at ``step``."""
        if step == self._recount_at:
            self._recount(step)
        self._slots = self._rows + (self._contexts & _CONTEXT_SLOTS - 1)
        self._guesses = predictions = self._followers.take(self._slots)
        agree = (predictions[0] == predictions[1]).view(np.int8)
        self._situations = self._weight_rows + (
            agree + agree + (predictions[1] > 0).view(np.int8)
        )
        self._weights = weights = self._weight_table.take(self._situations)
        self._novelty = self._unused >> 1
        total_count = self._repeats + self._unused + self._novelty
        self._unit = ((_TOTAL - weights[0] - weights[1]) / total_count).astype(np.int32)

    def find(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``."""
        is_swapped = self._guesses[1] < self._guesses[0]
        excess = target - self._unit * self._below.take(
            self._count_rows + self._guesses
        )
        excess[0] -= self._weights[1] * is_swapped
        excess[1] -= self._weights[0] * ~is_swapped
        predicted_mass = np.minimum(np.maximum(excess, 0), self._weights)
        count = ((target - predicted_mass[0] - predicted_mass[1]) / self._unit).astype(
            np.int64
        )
        return np.minimum(
            self._owners.take(self._owner_rows + count, mode="clip"), self._unused
        )

    def accept(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the symbol's interval, and update the model."""
        index = self._count_rows + symbol
        cum_count = self._below.take(index)
        is_new = symbol == self._unused
        count = self._below[1:].take(index) - cum_count + self._novelty * is_new
        hits = (self._guesses == symbol).astype(np.int32)
        weights = self._weights
        lower_weights = weights * (self._guesses < symbol)
        hit_weights = weights * hits
        start = self._unit * cum_count + lower_weights[0] + lower_weights[1]
        width = self._unit * count + hit_weights[0] + hit_weights[1]

        # If both orders hit, credit only order 2, which keeps the sum of the weights bounded.
        hits[0] &= ~hits[1]
        weights += (hits * _MAX_WEIGHT - weights) >> _ADAPTATION_SHIFT
        self._weight_table[self._situations.ravel()] = weights.ravel()
        self._followers[self._slots[0]] = self._followers[self._slots[1]] = symbol
        self._contexts[1] = self._contexts[0] * 1237 + symbol
        self._contexts[0] = symbol
        self._unused += is_new
        return start, width

    def _recount(self, step: int) -> None:
        """Refresh the order-0 counts. This is expensive, so it runs only when history doubles."""
        num_lanes = len(self._lane)
        self._recount_at = max(32, 2 * step)
        num_used = int(self._unused.max())
        recent = (
            self._history[self._counted : step].T + num_used * self._lane[:, None]
        ).ravel()
        self._seen[:, :num_used] += np.bincount(
            recent, minlength=num_lanes * num_used
        ).reshape(num_lanes, num_used)
        self._counted, self._repeats = step, step + 1 - self._unused
        # Symbols first seen before the next recount get a count of 1. Symbol 0 is a sentinel.
        width = num_used + self._recount_at - step
        counts = np.ones((num_lanes, width + 1), np.int16)
        counts[:, :num_used] = np.maximum(self._seen[:, :num_used], 1)
        counts[:, 0], counts[:, -1] = 0, width // 2
        cum_counts = np.cumsum(counts, axis=1, dtype=np.int16)
        self._below, self._count_rows = (cum_counts - counts).ravel(), self._lane * (
            width + 1
        )
        if self._invertible:
            symbols = np.arange(width + 1, dtype=np.int16)
            self._owners = np.concatenate([symbols.repeat(row) for row in counts])
            self._owner_rows = (
                np.cumsum(cum_counts[:, -1], dtype=np.int64) - cum_counts[:, -1]
            )


def _ids_to_symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's alphabet and each id's 1-based index in it."""
    positions = np.arange(len(ids), dtype=np.int16)
    # A lookup table indexed directly by id is fastest for typical vocabulary sizes.
    keys = ids if ids.max() < 1 << 20 else np.unique(ids, return_inverse=True)[1]
    first_position_by_key = np.full(int(keys.max()) + 1, BLOCK_IDS, np.int16)
    np.minimum.at(first_position_by_key, keys, positions)
    first_positions = first_position_by_key.take(keys)
    is_first = first_positions == positions
    return ids[is_first], np.cumsum(is_first, dtype=np.int16).take(first_positions)


def _encode(ids: np.ndarray) -> list[bytes]:
    blocks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    num_lanes, num_steps = len(blocks), len(blocks[0])
    # Pad a short final block with its first symbol. The decoder discards the padding.
    symbols = np.ones((num_lanes, num_steps), np.int16)
    prefixes = []
    for lane, block in enumerate(blocks):
        alphabet, symbols[lane, : len(block)] = _ids_to_symbols(block)
        itemsize = 2 if alphabet.max() < 1 << 16 else 4
        checksum = zlib.crc32(block.astype("<u4"))
        header = struct.pack(_HEADER, len(block), len(alphabet), itemsize, checksum)
        prefixes.append(header + alphabet.astype(f"<u{itemsize}").tobytes())

    history = np.ascontiguousarray(symbols.T)
    model = _ContextMixer(history, invertible=False)
    # Each lane's lower bound is a base-2**32 number. Carry propagation is deferred to the end.
    digits = np.zeros((num_steps * _PROBABILITY_BITS // 32 + 4, num_lanes), np.int64)
    flat_digits = digits.ravel()
    cursor = num_lanes + np.arange(num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    for step, symbol in enumerate(history):
        model.predict(step)
        start, width = model.accept(symbol)
        range_size >>= _PROBABILITY_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = (range_size < _LEAST_RANGE).nonzero()[0]
        flat_digits[cursor[renorm_lanes]] = low[renorm_lanes]
        low[renorm_lanes] = 0
        cursor[renorm_lanes] += num_lanes
        range_size[renorm_lanes] <<= 32
    flat_digits[cursor] = low
    lengths = cursor // num_lanes + 1
    for position in range(lengths.max() - 1, 0, -1):
        digits[position - 1] += digits[position] >> 32
    words = np.ascontiguousarray(digits[: lengths.max()].astype("<u4").T)
    return [
        prefix + row[:length].tobytes()
        for prefix, row, length in zip(prefixes, words, lengths)
    ]


def _parse(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        length, alphabet_size, itemsize, checksum = struct.unpack_from(_HEADER, block)
        alphabet = np.frombuffer(block, f"<u{itemsize}", alphabet_size, _HEADER_BYTES)
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + alphabet.nbytes)
    except (struct.error, TypeError, ValueError) as error:
        raise CorruptBlockError(f"A block is malformed: {error}") from error
    if not 0 < alphabet_size <= length <= BLOCK_IDS or len(words) < 2:
        raise CorruptBlockError("A block has an impossible header")
    return length, checksum, alphabet, words


def _decode(blocks: Sequence[bytes]) -> list[np.ndarray]:
    lengths, checksums, alphabets, streams = zip(*map(_parse, blocks))
    words = np.concatenate(streams)
    cursor = np.cumsum([1, *map(len, streams[:-1])])
    offset = (words[cursor - 1].astype(np.int64) << 32 | words[cursor]) % _FULL_RANGE
    range_size = np.full(len(blocks), _FULL_RANGE)
    history = np.zeros((max(lengths), len(blocks)), np.int16)
    model = _ContextMixer(history, invertible=True)
    for step in range(len(history)):
        model.predict(step)
        range_size >>= _PROBABILITY_BITS
        # The mask only affects lanes that are corrupt or past the end of their block.
        history[step] = symbol = model.find(
            (offset // range_size).astype(np.int32) & (_TOTAL - 1)
        )
        start, width = model.accept(symbol)
        offset -= range_size * start
        range_size *= width
        renorm_lanes = (range_size < _LEAST_RANGE).nonzero()[0]
        cursor[renorm_lanes] = next_index = cursor[renorm_lanes] + 1
        offset[renorm_lanes] = offset[renorm_lanes] << 32 | words.take(
            next_index, mode="clip"
        )
        range_size[renorm_lanes] <<= 32

    decoded = [
        alphabet.astype("<u4").take(symbols[:length] - 1, mode="clip")
        for alphabet, symbols, length in zip(
            alphabets, np.ascontiguousarray(history.T), lengths
        )
    ]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptBlockError("A block does not match its checksum")
    return decoded
