"""An id membership summary that takes under four bytes per id and has no false negatives.

Dense 64-id words are stored as exact bitmaps, which take a few bits per id for serial ids. Only
sparse ids go into a Bloom filter. Both parts are probed per word rather than per id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, count, when
from pyspark.sql.types import LongType

from deedflow.operators import bloom, id_sets
from deedflow.operators.id_sets import WORD_COLUMN
from deedflow.operators.joins import materialize_join_side
from deedflow.schemas import build_schema, get_column_types
from deedflow.sources.scratch import stage_with_metrics

# Each row is either an exact bitmap word or a Bloom filter block.
ID_SUMMARY_SCHEMA = build_schema(
    word=LongType(), members=LongType(), **get_column_types(bloom.FILTER_SCHEMA)
)

# An exact bitmap word takes 16 bytes.
_MIN_EXACT_MEMBERS = 5
_WORDS_PER_FILE = 2_000_000


def build_id_summary(df: DataFrame) -> DataFrame:
    """Build a membership summary of the ``id`` column."""
    is_dense = bit_count("bits") >= _MIN_EXACT_MEMBERS
    words, metrics = stage_with_metrics(
        id_sets.build_id_bitmap(df),
        "ids",
        words=count("*"),
        scattered=id_sets.bitmap_cardinality(when(~is_dense, col("bits"))),
    )
    dense_words = words.filter(is_dense).select(
        WORD_COLUMN, col("bits").alias("members")
    )
    sparse_ids = id_sets.explode_bitmap(words.filter(~is_dense))
    bloom_blocks = bloom.build_filter(
        sparse_ids, "id", WORD_COLUMN, metrics["scattered"]
    )
    summary = dense_words.unionByName(bloom_blocks, allowMissingColumns=True)
    return summary.coalesce(metrics["words"] // _WORDS_PER_FILE + 1)


def flag_candidate_ids(
    df: DataFrame, summary: DataFrame, flag_column: str
) -> DataFrame:
    """Return each distinct ``id`` with a flag, false only if the summarized table lacks the id."""
    dense_words = summary.filter(col(WORD_COLUMN).isNotNull()).select(
        WORD_COLUMN, "members"
    )
    bloom_blocks = summary.filter(col(WORD_COLUMN).isNull()).select(
        bloom.FILTER_SCHEMA.names
    )
    words = id_sets.build_id_bitmap(df).join(dense_words, WORD_COLUMN, "left")
    words = bloom.with_blocks(
        words, WORD_COLUMN, materialize_join_side(bloom_blocks, "bloom-blocks")
    )
    is_candidate = id_sets.bitmap_contains_id("members") | (
        col("members").isNull() & bloom.might_contain("id")
    )
    return id_sets.explode_bitmap(words).select("id", is_candidate.alias(flag_column))
