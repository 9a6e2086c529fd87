"""A Bloom filter implemented as a bounded-size broadcast table, using only built-in functions.

This is a split-block filter (Putze, Sanders and Singler, 2007): each hash selects one row and sets
one bit in each of that row's eight words, so a probe is a single lookup in generated code.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.frames import unique_column_name

# 32 MiB of bits, enough for about 12 million members at the target false positive rate.
MAX_BLOCKS = 1 << 19

_WORDS = 8
_MEMBERS_PER_BLOCK = 24


def apply_bloom_filter(
    df: DataFrame, probe_hash: Column, members_df: DataFrame
) -> DataFrame:
    """Keep rows whose 64-bit ``probe_hash`` may match a ``hash`` in materialized ``members_df``.

    ``df`` is not shuffled and there are no false negatives. The false positive rate is below 0.1%,
    or higher once the filter reaches ``MAX_BLOCKS``, so callers must follow with an exact join.
    """
    num_blocks = min(members_df.count() // _MEMBERS_PER_BLOCK + 1, MAX_BLOCKS)
    block_col = unique_column_name(df, "_block")
    word_cols = [unique_column_name(df, f"_word{i}") for i in range(_WORDS)]

    def get_block_index(hash_value: Column) -> Column:
        return F.pmod(F.xxhash64(hash_value), F.lit(num_blocks))

    bloom_df = members_df.groupBy(get_block_index(F.col("hash")).alias(block_col)).agg(
        *(
            F.bit_or(mask).alias(word_col)
            for word_col, mask in zip(word_cols, _block_bit_masks(F.col("hash")))
        )
    )
    bit_checks = (
        F.col(word_col).bitwiseAND(mask) != 0
        for word_col, mask in zip(word_cols, _block_bit_masks(probe_hash))
    )
    might_contain = reduce(
        and_, bit_checks, get_block_index(probe_hash) == F.col(block_col)
    )
    return df.join(F.broadcast(bloom_df), might_contain, "semi")


def _block_bit_masks(hash_value: Column) -> list[Column]:
    """Return the single-bit mask that the hash sets in each word of a block."""
    bit_positions = (
        F.shiftright(hash_value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
