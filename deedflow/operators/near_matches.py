"""Fuzzy matching of rows that share a blocking key and whose texts are within edit distance 1.

There is no all-pairs comparison, so blocks can be of any size. The cost scales with the total
length of the distinct texts and the number of pairs returned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from deedflow.operators.joins import skew_aware_join
from deedflow.session import shuffle_partitions
from deedflow.sources.scratch import stage

_IDS_PER_TILE = 256
_CHUNK_LENGTH = 1024


def find_pairs_within_one_edit(df: DataFrame) -> DataFrame:
    """Match rows (``id``, ``block``, ``text``) into pairs ``id_a`` < ``id_b`` with their ``block``
    and ``distance``: 0 for equal texts, 1 if one code point is inserted, deleted or substituted.
    """
    distinct_texts_df = df.groupBy("block", "text").agg(
        F.min("id").alias("text_id"),
        count("*").alias("rows"),
        ceil(count("*") / _IDS_PER_TILE).alias("tiles"),
    )
    texts_df = stage(distinct_texts_df, "texts")
    exact_matches_df = texts_df.filter(col("rows") > 1).select(
        "block", *_suffix_columns("a"), *_suffix_columns("b"), lit(0).alias("distance")
    )
    return _expand_to_id_pairs(
        exact_matches_df.unionByName(_find_one_edit_text_pairs(texts_df)),
        _tiles(df, texts_df),
    )


def _suffix_columns(
    suffix: str, names: tuple[str, ...] = ("text", "tiles")
) -> list[Column]:
    return [col(name).alias(f"{name}_{suffix}") for name in names]


def _find_one_edit_text_pairs(texts_df: DataFrame) -> DataFrame:
    """Find pairs of distinct texts that share a single-wildcard pattern.

    Texts with the same pattern differ only at the wildcard, so every candidate pair is a match,
    barring hash collisions.
    """
    patterns_df = _hash_wildcard_patterns(texts_df)
    left_df, right_df = (
        patterns_df.select("pattern", *_suffix_columns(side, ("text_id",)))
        for side in "ab"
    )
    # Force a sort-merge join: Spark estimates a generator's size from its input and would
    # otherwise broadcast all the patterns.
    candidates_df = (
        left_df.hint("merge").join(right_df, "pattern").filter("text_id_a < text_id_b")
    )
    pairs_df = candidates_df.drop("pattern").distinct()
    for side in "ab":
        text_details_df = texts_df.select(
            *_suffix_columns(side, ("text_id", "block", "text", "tiles"))
        )
        pairs_df = pairs_df.join(text_details_df, f"text_id_{side}")
    is_match = (col("block_a") == col("block_b")) & (
        levenshtein("text_a", "text_b", 1) == 1
    )
    return pairs_df.filter(is_match).selectExpr(
        "block_a AS block", "text_a", "tiles_a", "text_b", "tiles_b", "1 AS distance"
    )


def _hash_wildcard_patterns(texts_df: DataFrame) -> DataFrame:
    """Return a pattern hash per ``text_id`` and wildcard, which spans zero or one code points.

    The text outside the wildcard's chunk is hashed once per chunk to limit the cost of long texts.
    """
    chunk_start = col("start")
    wildcard_width = col("covers")
    wildcard_pos = col("hole")
    last_wildcard_pos = length("text") - wildcard_width
    chunk_length = _CHUNK_LENGTH - 1 + wildcard_width
    context_hash = xxhash64(
        "block",
        left("text", chunk_start),
        substr("text", chunk_start + chunk_length + 1),
    )
    pattern_hash = xxhash64(
        "outside",
        left("chunk", wildcard_pos),
        substr("chunk", wildcard_pos + wildcard_width + 1),
    )
    return (
        texts_df.withColumn("covers", explode(lit([0, 1])))
        .filter(last_wildcard_pos >= 0)
        .withColumn(
            "start", explode(sequence(lit(0), last_wildcard_pos, lit(_CHUNK_LENGTH)))
        )
        .withColumns(
            {
                "chunk": substr("text", chunk_start + 1, chunk_length),
                "outside": context_hash,
            }
        )
        .withColumn("hole", explode(sequence(lit(0), length("chunk") - wildcard_width)))
        .select("text_id", pattern_hash.alias("pattern"))
    )


def _tiles(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Hash-bucket each text's ids into tiles: arrays of up to roughly ``_IDS_PER_TILE`` ids."""
    frequent_texts_df = texts_df.filter(col("tiles") > 1).select(
        "block", "text", "tiles"
    )
    with_tile_count_df = skew_aware_join(
        df, frequent_texts_df, ["block", "text"], "left", spread_by="id"
    )
    tile_index = pmod(xxhash64("id"), coalesce("tiles", lit(1))).alias("tile")
    return with_tile_count_df.groupBy("block", "text", tile_index).agg(
        collect_list("id").alias("ids")
    )


def _expand_to_id_pairs(text_pairs_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Expand text pairs into id pairs, repartitioning by tile pair to balance the work."""
    pairs_df = text_pairs_df
    for side in "ab":
        tile_indices = explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        pairs_df = pairs_df.withColumn(f"tile_{side}", tile_indices).join(
            tiles_df.select("block", *_suffix_columns(side, ("text", "tile", "ids"))),
            ["block", f"text_{side}", f"tile_{side}"],
        )
    repartitioned_df = pairs_df.repartition(
        shuffle_partitions(tiles_df.sparkSession),
        "block",
        "text_a",
        "tile_a",
        "text_b",
        "tile_b",
    )
    return (
        repartitioned_df.select(
            "block", "distance", explode("ids_a").alias("a"), "ids_b"
        )
        .select("block", "distance", "a", explode("ids_b").alias("b"))
        .filter((col("distance") == 1) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("id_a"),
            greatest("a", "b").alias("id_b"),
            "block",
            "distance",
        )
    )
