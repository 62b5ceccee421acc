"""Near-duplicate detection: cluster documents into connected components of verified pairs.

Any two near-duplicates that share an Order MinHash bucket end up in the same cluster, regardless
of bucket size, without materializing all pairs in the bucket:

1. Exact duplicates (documents with the same words) are collapsed to one representative.
2. Each bucket member is aligned with the bucket's leader (its smallest id), which resolves most
   buckets. The resulting connected components are tracked in the ``family`` column.
3. Hot buckets can fill up with documents that only share a passage. Documents that share too few
   shingles with all the others combined cannot be a near-duplicate of any of them, and are pruned.
4. Buckets that still have multiple components are split into blocks of bounded size, and block
   pairs (tiles) are distributed across tasks. The largest component is not compared with itself.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from deedflow.llm import arrays
from deedflow.llm.classes import EDGE_SCHEMA, find_component_roots, relabel_with_roots
from deedflow.llm.corpus import (
    select_id_and_text,
    filter_by_ids,
    filter_documents,
    deduplicate_by_id,
    read_corpus,
    materialize,
    materialize_and_count,
)
from deedflow.llm.order_minhash import OrderMinHash, labelled
from deedflow.llm.tasks import (
    Record,
    to_columnar_batches,
    map_batches,
    map_partitions,
    repartition_small_input,
)
from deedflow.operators.joins import skew_aware_join

_SKETCH_SCHEMA = "doc_id long, size long, digest binary, buckets array<long>"
_SHINGLE_SCHEMA = "doc_id long, family long, shingle long"
_TILE_KEYS = ["bucket", "low_block", "high_block"]

_BLOCK_SHINGLES = 100_000
# Each document counts as at least this many shingles, which caps the documents per block.
_MIN_SIZE = 256
# Above this many blocks, counting a bucket's shingles is cheaper than comparing its block pairs.
_HOT_BUCKET_BLOCKS = 4


def find_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in its cluster) and
    ``kept`` (whether it has that id). ``block_shingles`` controls task size and does not affect
    the result.

    Null texts and texts without words form a single cluster. A text shorter than one shingle only
    matches texts with the same words. The similarity threshold is inclusive. See
    ``deduplicate_by_id`` for null and duplicate ids. Extra columns are ignored.
    """
    return _cluster_documents(
        deduplicate_by_id(select_id_and_text(documents)), method, block_shingles
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    return filter_documents(
        documents,
        lambda df: _cluster_documents(select_id_and_text(df), method, _BLOCK_SHINGLES),
    )


def _cluster_documents(
    texts: DataFrame, method: OrderMinHash, block_shingles: int
) -> DataFrame:
    sketches = materialize(
        map_batches(
            repartition_small_input(texts),
            partial(_sketch_batch, method),
            _SKETCH_SCHEMA,
        ),
        "sketches",
    )
    exact_duplicates = materialize(_find_exact_duplicates(sketches), "copies")
    followers = materialize(
        _find_bucket_followers(sketches.join(exact_duplicates, "doc_id", "left_anti")),
        "followers",
    )
    candidate_ids = followers.select(
        explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    texts = materialize(filter_by_ids(texts, candidate_ids, "left_semi"), "compared")

    initial_roots = find_component_roots(_find_leader_edges(followers, texts, method))
    pairwise_candidates = followers.filter("members > 2").selectExpr(
        "bucket", "doc_id", "size", "doc_id family"
    )
    members = materialize(
        relabel_with_roots(pairwise_candidates, "family", initial_roots), "members"
    )
    blocks = _assign_blocks(
        _prune_hot_buckets(members, texts, method, block_shingles), block_shingles
    )
    tiles = _tiles(blocks.join(texts, "doc_id"))
    merged_roots = find_component_roots(
        map_partitions(tiles, partial(_find_tile_edges, method), EDGE_SCHEMA)
    )

    exact_clusters = sketches.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", coalesce("original", "doc_id").alias("class_id")
    )
    initial_clusters = materialize(
        relabel_with_roots(exact_clusters, "class_id", initial_roots), "families"
    )
    clusters = relabel_with_roots(initial_clusters, "class_id", merged_roots)
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def _sketch_batch(method: OrderMinHash, batch: pa.RecordBatch) -> Record:
    doc_shingles = method.shingles(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "size": list(map(len, doc_shingles)),
        "digest": [
            blake2b(shingles, digest_size=16).digest() for shingles in doc_shingles
        ],
        "buckets": list(map(method.buckets, doc_shingles)),
    }


def _non_leader_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows except the one with the smallest ``doc_id`` per key.

    Adds that id as ``leader`` and the group size as ``members``.
    """
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    duplicate_keys = materialize(groups.filter(col("members") > 1), f"shared-{key}")
    joined = skew_aware_join(rows, duplicate_keys, [key], "inner", spread_by="doc_id")
    return joined.filter(col("doc_id") != col("leader"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    duplicates = _non_leader_rows(sketches.select("doc_id", "digest"), "digest")
    return duplicates.select("doc_id", col("leader").alias("original"))


def _find_bucket_followers(sketches: DataFrame) -> DataFrame:
    members = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    return _non_leader_rows(members, "bucket")


def _find_leader_edges(
    followers: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch) -> Record:
        pair_shingles = method.shingles(batch["text"]), method.shingles(
            batch["leader_text"]
        )
        matches = batch.select(["doc_id", "leader"]).filter(
            list(map(method.are_near, *pair_shingles))
        )
        return {"node": matches["doc_id"], "root": matches["leader"]}

    pairs = followers.select("doc_id", "leader").distinct().join(texts, "doc_id")
    leader_texts = texts.toDF("leader", "leader_text")
    text_pairs = skew_aware_join(
        pairs, leader_texts, ["leader"], "inner", spread_by="doc_id"
    )
    return map_batches(text_pairs, verify_pairs, EDGE_SCHEMA)


def _find_unresolved_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the buckets that contain multiple components, with their block counts.

    ``family_blocks`` is the count for the ``largest`` component, and ``open_blocks`` for the rest.
    """
    return (
        members.groupBy("bucket", "family")
        .agg(
            F.sum(greatest("size", lit(_MIN_SIZE))).alias("size"),
            F.min("size").alias("shortest"),
        )
        .groupBy("bucket")
        .agg(
            max_by("family", "size").alias("largest"),
            ceil(F.max("size") / block_shingles).alias("family_blocks"),
            ceil((F.sum("size") - F.max("size")) / block_shingles).alias("open_blocks"),
            (F.sum("size") <= block_shingles).alias("is_small"),
            F.min("shortest").alias("shortest"),
        )
        .filter(col("open_blocks") > 0)
    )


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, method: OrderMinHash, block_shingles: int
) -> DataFrame:
    """Drop hot-bucket members that share too few shingles with other components to match."""

    def explode_shingles(batch: pa.RecordBatch) -> Record:
        shingles = list(map(labelled, method.shingles(batch["text"])))
        row_indices = arrays.owners(arrays.lengths_to_offsets(list(map(len, shingles))))
        id_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "family")
        }
        return id_columns | {"shingle": np.concatenate(shingles).view(np.int64)}

    hot_buckets = _find_unresolved_buckets(members, block_shingles).filter(
        col("open_blocks") > _HOT_BUCKET_BLOCKS
    )
    hot_buckets, n_hot_buckets = materialize_and_count(
        hot_buckets.select("bucket", "shortest"), "crowded"
    )
    if not n_hot_buckets:
        return members
    flagged_members = skew_aware_join(
        members, hot_buckets, ["bucket"], "left", spread_by="doc_id"
    )
    hot_docs = (
        flagged_members.filter(col("shortest").isNotNull())
        .select("doc_id", "family")
        .distinct()
    )
    shingles = materialize(
        map_batches(hot_docs.join(texts, "doc_id"), explode_shingles, _SHINGLE_SCHEMA),
        "shingles",
    )
    is_shared = (F.min("family") < F.max("family")).alias("is_shared")
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(is_shared).filter("is_shared"),
        "shared-shingles",
    )
    shared_by_doc = skew_aware_join(
        shingles, shared_shingles, ["shingle"], "left_semi", "doc_id"
    ).groupBy("doc_id")

    size, threshold = col("size"), method.threshold
    min_match_size = greatest("shortest", size * threshold)
    can_match = col("count") >= floor(
        (size + min_match_size) * threshold / (1 + threshold)
    )
    members_with_counts = flagged_members.join(shared_by_doc.count(), "doc_id", "left")
    retained_members = members_with_counts.filter(col("shortest").isNull() | can_match)
    return materialize(retained_members.select(members.columns), "members")


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member of an unresolved bucket a ``block`` and a count of ``partners`` blocks.

    A bucket's ``open_blocks`` are numbered first. The remaining blocks hold its largest component
    and are not paired with each other.
    """
    unresolved_buckets = _find_unresolved_buckets(members, block_shingles)
    member_hash = xxhash64("doc_id", "bucket")
    open_blocks = col("open_blocks")
    in_dedicated_block = (col("family") == col("largest")) & ~col("is_small")
    block = when(in_dedicated_block, open_blocks + pmod(member_hash, "family_blocks"))
    extra_partners = when(in_dedicated_block | col("is_small"), 0).otherwise(
        col("family_blocks")
    )
    return (
        skew_aware_join(
            members,
            materialize(unresolved_buckets, "unsettled"),
            ["bucket"],
            "inner",
            "doc_id",
        )
        .withColumn("block", block.otherwise(pmod(member_hash, open_blocks)))
        .select(
            "bucket",
            "block",
            "doc_id",
            "family",
            (open_blocks + extra_partners).alias("partners"),
        )
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to all of its tiles (block pairs), then partition and sort by tile."""
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return (
        members.withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(tile_columns)
        .drop("partner", "partners")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block", "doc_id")
    )


def _find_tile_edges(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Record]:
    """Return edges between components that are connected by a near-duplicate pair."""
    rows = (
        row | {"shingles": shingles}
        for batch in batches
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(), method.shingles(batch["text"])
        )
    )

    def generate_edges() -> Iterator[Record]:
        for (_, low_block, high_block), tile in groupby(rows, itemgetter(*_TILE_KEYS)):
            blocks, component_ids, doc_shingles = zip(
                *map(itemgetter("block", "family", "shingles"), tile)
            )
            split_index = None if low_block == high_block else blocks.count(low_block)
            if split_index not in (0, len(blocks)):
                for left, right in method.links(
                    doc_shingles, np.array(component_ids), split_index
                ):
                    yield {"node": component_ids[left], "root": component_ids[right]}

    return to_columnar_batches(generate_edges())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document in the corpus with its near-duplicate cluster id."""
    return find_near_duplicates(read_corpus(spark, folder))
