"""A blocked Bloom filter represented as a table, so it can be built, stored and probed in parallel.

Each key sets a few bits in a single small block (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). Building is an aggregation by block and probing is a join on the block, so no
machine has to hold the whole filter. Keys with the same ``block_key`` share a block, so one row of
that join is enough to probe them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType

from deedflow.functions.gaps import all_of
from deedflow.schemas import build_schema

# 256 bits per 16 keys: two bytes per key, for a false positive rate of about 0.2%.
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 16

FILTER_SCHEMA = build_schema(
    **dict.fromkeys(("blocks", "block", *_WORD_COLUMNS), LongType())
)


def _block_index(block_key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(block_key), lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's two-bit mask per word. Each position comes from six bits of a second hash."""
    position_hash = xxhash64(key, lit("places"))

    def bit_mask(index: int) -> Column:
        position = shiftright(position_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }


def build_filter(df: DataFrame, key: str, block_key: str, num_keys: int) -> DataFrame:
    """Build a Bloom filter over the ``key`` column, sized for ``num_keys`` keys."""
    num_blocks = num_keys // _KEYS_PER_BLOCK + 1
    word_aggs = (bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
    blocks = df.groupBy(_block_index(block_key, num_blocks).alias("block")).agg(
        *word_aggs
    )
    return blocks.select(lit(num_blocks).cast("bigint").alias("blocks"), "*")


def with_blocks(df: DataFrame, block_key: str, bloom_filter: DataFrame) -> DataFrame:
    """Left-join each row to its Bloom filter block."""
    first_block = bloom_filter.select("blocks").first()
    indexed = df.withColumn(
        "block", _block_index(block_key, first_block.blocks if first_block else 1)
    )
    return indexed.join(
        bloom_filter if first_block else bloom_filter.limit(0), "block", "left"
    )


def might_contain(key: str) -> Column:
    """Test membership on ``with_blocks`` output, with rare false positives and no false negatives.

    The key must have the same data type as when the filter was built.
    """
    return all_of(
        col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _bit_masks(key).items()
    )
