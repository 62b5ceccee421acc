"""Substring deduplication: remove long passages that also occur in a document with a smaller ID.

Documents are matched against suffix automata of reference shards, and maximal matches of at least
one window are removed. Comparing every document with every shard would take quadratic time, so
anchors act as blocking keys: a window is only checked against the earliest shard with its anchor.

That check is conclusive unless three or more anchors share the fingerprint, in which case an
earlier copy may be in a shard other than the earliest. Such ambiguous windows, if unmatched, are
retried in another pass with a fingerprint of the whole window. Each pass eliminates the earliest
shard for each anchor, and every match is verified by an automaton, so hash collisions can add a
pass but never change the result.
"""

import pickle
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    min_by,
    sha2,
    struct,
    trim,
)

from deedflow.llm import shard_matching
from deedflow.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    read_corpus,
    collapse_whitespace,
    materialize,
)
from deedflow.llm.shard_matching import ShardMatcher
from deedflow.llm.tasks import Record, map_batches, map_records, repartition_small_input
from deedflow.operators.joins import skew_aware_join
from deedflow.session import create_local_df

_SHARD_KEYS = ["doc_id", "first"]
_REFERENCE_KEYS = ["reference_id", "reference_first"]

# Only shards with unusually long words exceed this limit.
_MAX_BROADCAST_SHARD_BYTES = 128 << 10


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_windows: int = 2048,
    broadcast_shards: int = 256,
) -> DataFrame:
    """Remove every word in a ``window``-word sequence that also occurs in an earlier document.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and
    the ``removed`` spans as word offsets. Windows are matched on the input text, before any removal.

    The automata of the ``broadcast_shards`` most used reference shards are broadcast to avoid skew
    when many documents share a passage. Each covers at most ``shard_windows`` windows and 128 KB of
    text. The remaining references are joined to their documents, which gives the same results.

    Null text is treated as empty, and repetition within a single document is not removed. See
    ``deduplicate_by_id`` for how null and duplicate IDs are handled. Extra columns are ignored.
    """
    matcher = ShardMatcher(window, shard_windows)
    documents = deduplicate_by_id(select_id_and_text(documents))
    full_texts = documents.withColumn("origin", lit(0).cast("long"))
    probes = _build_probes(
        repartition_small_input(full_texts), matcher, (window + 1) // 2
    )
    pass_results = [
        _match_passages(
            _build_passages(full_texts, probes, lit(0), matcher),
            matcher,
            broadcast_shards,
        )
    ]
    while not (
        unresolved := pass_results[-1].select("doc_id", inline("unsettled"))
    ).isEmpty():
        passages = _build_passages(
            unresolved,
            _build_probes(unresolved, matcher, window),
            col("first"),
            matcher,
        )
        pass_results.append(_match_passages(passages, matcher, broadcast_shards))
    duplicate_spans = (
        reduce(DataFrame.union, pass_results)
        .select("doc_id", explode("repeats").alias("span"))
        .groupBy("doc_id")
        .agg(collect_list("span").alias("repeats"))
    )
    docs_with_spans = documents.join(duplicate_spans, "doc_id", "left")
    return map_batches(
        docs_with_spans, shard_matching.remainders, shard_matching.DEDUPED_TEXT_SCHEMA
    )


def _build_probes(
    texts: DataFrame, matcher: ShardMatcher, anchor_words: int
) -> DataFrame:
    """Return one probe per (shard, reference) pair, with the runs of windows to check in ``wanted``."""
    compute_anchors = partial(matcher.anchors, anchor_words=anchor_words)
    anchors = materialize(
        map_batches(texts, compute_anchors, shard_matching.ANCHOR_SCHEMA), "anchors"
    )
    earliest_shards = anchors.groupBy("fingerprint").agg(
        F.min("doc_id").alias("reference_id"),
        min_by("first", "doc_id").alias("reference_first"),
        count("*").alias("sharers"),
    )
    shared_anchors = materialize(
        earliest_shards.filter(col("sharers") > 1), "shared-anchors"
    )
    window_run = array("start", "count", (col("sharers") > 2).cast("int"))
    probes = (
        skew_aware_join(
            anchors,
            shared_anchors,
            ["fingerprint"],
            "inner",
            spread_by=struct(*_SHARD_KEYS),
        )
        .filter("doc_id != reference_id OR first != reference_first")
        .groupBy(*_SHARD_KEYS, *_REFERENCE_KEYS)
        .agg(collect_list(window_run).alias("wanted"))
    )
    return materialize(probes, "probes")


def _build_passages(
    texts: DataFrame, probes: DataFrame, origin: Column, matcher: ShardMatcher
) -> DataFrame:
    """Attach words to the probes and their references. ``origin`` is the offset of a shard's text."""
    reference_keys = probes.select(*_REFERENCE_KEYS).distinct()
    references = reference_keys.selectExpr(
        "reference_id AS doc_id", "reference_first AS first", *_REFERENCE_KEYS
    )
    requests = (
        probes.unionByName(references, allowMissingColumns=True)
        .groupBy("doc_id", origin.cast("long").alias("origin"))
        .agg(collect_list(struct("first", *_REFERENCE_KEYS, "wanted")).alias("needs"))
    )
    requested_texts = texts.join(requests, ["doc_id", "origin"])
    return materialize(
        map_records(requested_texts, matcher.passages, shard_matching.PASSAGE_SCHEMA),
        "passages",
    )


def _match_passages(
    passages: DataFrame, matcher: ShardMatcher, broadcast_shards: int
) -> DataFrame:
    """Run ``ShardMatcher.match`` on all probes and materialize the results."""
    spark = passages.sparkSession
    is_probe = col("wanted").isNotNull()
    probes = passages.filter(is_probe)
    references = passages.filter(~is_probe).selectExpr(
        *_REFERENCE_KEYS, "words AS reference_words"
    )
    automata = _build_top_automata(probes, references, broadcast_shards)
    hot_keys = broadcast(
        create_local_df(spark, automata, references.select(*_REFERENCE_KEYS).schema)
    )
    hot_probes, cold_probes = (
        probes.join(hot_keys, _REFERENCE_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    joined = skew_aware_join(
        cold_probes,
        references,
        _REFERENCE_KEYS,
        "inner",
        spread_by=struct(*_SHARD_KEYS),
    )
    sorted_probes = joined.sortWithinPartitions(*_REFERENCE_KEYS).unionByName(
        hot_probes.sortWithinPartitions(*_REFERENCE_KEYS), allowMissingColumns=True
    )
    broadcast_automata = spark.sparkContext.broadcast(automata)
    matches = map_records(
        sorted_probes,
        lambda rows: matcher.match(rows, broadcast_automata.value),
        shard_matching.MATCH_RESULT_SCHEMA,
    )
    try:
        return materialize(matches, "matches")
    finally:
        broadcast_automata.destroy()


def _build_top_automata(
    probes: DataFrame, references: DataFrame, max_automata: int
) -> dict[tuple[int, int], bytes]:
    """Collect automata for up to ``max_automata`` of the most used references.

    The automata are built and serialized on the executors.
    """

    def build_serialized_automata(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            automaton = shard_matching.build_automaton(row.pop("reference_words"))
            yield row | {"automaton": pickle.dumps(automaton)}

    probe_counts = probes.groupBy(*_REFERENCE_KEYS).count()
    top_keys = probe_counts.orderBy(desc("count"), *_REFERENCE_KEYS).limit(max_automata)
    small_references = references.filter(
        length("reference_words") <= _MAX_BROADCAST_SHARD_BYTES
    )
    top_references = small_references.join(
        broadcast(top_keys), _REFERENCE_KEYS, "left_semi"
    )
    automata = map_records(
        top_references,
        build_serialized_automata,
        "reference_id long, reference_first long, automaton binary",
    )
    return {
        (doc_id, first): automaton for doc_id, first, automaton in automata.collect()
    }


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in duplicate 50-word passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus(spark, corpus_dir))
    digest = sha2(trim(collapse_whitespace("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
