"""A blocked Bloom filter (Putze et al., 2007) stored as a table, using only DataFrame functions.

Each key maps to one block of eight 64-bit words and sets one bit per word. The filter has one row
per block, so a membership test is a single lookup in a broadcast hash join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from deedflow.functions.gaps import all_of

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks, stored one per row. All-zero blocks are omitted."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, n_keys: int, bits_per_key: float, max_bytes: int
    ) -> "BlockedBloomFilter":
        """Build a filter from a single-column DataFrame. Exceeding the capacity of ``max_bytes``
        raises the false positive rate but never causes false negatives.
        """
        target_blocks = math.ceil(n_keys * bits_per_key / (8 * _BLOCK_BYTES))
        n_blocks = max(1, min(target_blocks, max_bytes // _BLOCK_BYTES))
        blocks_df = (
            _with_hashes(keys_df, keys_df.columns[0], n_blocks)
            .groupBy("_block")
            .agg(
                *(
                    bit_or(_bit_mask(index)).alias(word)
                    for index, word in enumerate(_WORD_COLUMNS)
                )
            )
        )
        return cls(blocks_df, n_blocks)

    def screen(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false if the key is definitely not in the filter."""
        bit_checks = (
            col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(_WORD_COLUMNS)
        )
        return (
            _with_hashes(df, key_col, self.n_blocks)
            .join(broadcast(self.blocks), "_block", "left")
            .select(
                *df.columns, coalesce(all_of(bit_checks), lit(False)).alias(output_col)
            )
        )


def _with_hashes(df: DataFrame, key_col: str, n_blocks: int) -> DataFrame:
    hashed_df = df.withColumn("_bits", xxhash64(key_col))
    return hashed_df.withColumn("_block", pmod(xxhash64("_bits"), lit(n_blocks)))


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for one word of its block, selected by six hash bits."""
    return expr(f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * word_index}) & 63))")
