"""Sample a corpus to target mixture weights over a domain > language > source hierarchy.

Each node's token quota is split among its children by weight. A child's shortfall is redistributed
to its siblings, and only their combined shortfall is passed up to the parent's siblings. Each leaf
then samples its documents in epochs, with a separate seeded shuffle per epoch, up to its quota.

Texts are read only once, to count tokens. To avoid sorting a whole leaf, a histogram over the
shuffle order locates the small bucket that contains the last epoch's cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from deedflow.llm.corpus import (
    filter_documents,
    deduplicate_by_id,
    or_empty,
    read_corpus,
    materialize,
)
from deedflow.llm.tasks import Record, map_batches, repartition_small_input
from deedflow.llm.tokens import encoder_for, tokenizer_file
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.ordering import running, sum_after, sum_before
from deedflow.session import shuffle_partitions

LEVELS = ["domain", "lang", "source"]

_TOKEN_COUNT_SCHEMA = (
    "doc_id long, domain string, lang string, source string, n_tokens long"
)


@dataclass(frozen=True)
class Mixture:
    """Token budget and sampling weights for a data mixture.

    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. ``domain_of``
    maps sources to domains; unmapped sources fall back to ``other_domain``. ``weights`` maps a
    path, such as ``("web",)`` or ``("web", "en")``, to its weight relative to its siblings; the
    default is 1, and 0 excludes it. A document is sampled at most ``max_epochs`` times, even if
    that leaves the budget unmet.
    """

    tokens: int | None = None
    share: float = 1.0
    domain_of: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.tokens or 0,
                self.share,
                self.max_epochs - 1,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError(
                "a mixture needs an epoch, and neither a negative budget nor weight"
            )

    def weight(self, path: Sequence[str]) -> Column:
        """Return the weight of the node identified by the ``path`` columns."""
        weights_by_key = {
            "\0".join(node): float(weight) for node, weight in self.weights.items()
        }
        return _lookup_or_default(concat_ws("\0", *path), weights_by_key, default=1.0)


# Default mixture for numbered sources: 50% web text, with English weighted 3x each other language.
STANDARD_MIXTURE = Mixture(
    domain_of={f"src{n}": "reference" if n < 5 else "forums" for n in range(1, 10)},
    weights={
        ("web",): 5,
        ("reference",): 3,
        ("forums",): 2,
        **{(domain, "en"): 3 for domain in ("web", "reference", "forums")},
    },
    max_epochs=2,
)


def allocate_quotas(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's token ``quota`` from its available tokens (``supply``).

    Quotas sum to the budget, or to the total capacity of the leaves if that is smaller. A node may
    have any number of children, such as one source per web host.
    """
    paths = [LEVELS[:depth] for depth in range(1, len(LEVELS) + 1)]
    is_included = least(*map(mixture.weight, paths)) > 0
    capacity = when(is_included, col("supply") * mixture.max_epochs).otherwise(0)
    leaves = leaves.withColumns({"capacity": capacity, "root": lit("corpus")})
    budget = coalesce(lit(mixture.tokens), floor(F.sum("supply") * mixture.share))
    nodes = leaves.groupBy("root").agg(budget.alias("quota"))
    for path in paths:
        children = leaves.groupBy("root", *path).agg(
            F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity")
        )
        weighted_children = children.withColumn("weight", mixture.weight(path))
        nodes = _allocate_child_quotas(nodes, weighted_children, ["root", *path])
    return nodes.select(*LEVELS, "supply", "quota")


def _allocate_child_quotas(
    parents: DataFrame, children: DataFrame, path: Sequence[str]
) -> DataFrame:
    """Split each parent's ``quota`` among its children by weight, up to capacity (water-filling).

    Siblings are ordered by capacity per unit weight. Each estimates the tokens per unit weight,
    assuming all earlier siblings are exhausted. Wrong estimates are always too low, so the maximum
    is the correct rate. Shares are rounded down, and the remainder goes one token each to the
    siblings that would be exhausted last.
    """
    *parent_keys, child_key = path
    siblings = running(
        children.withColumn("runs_out", try_divide("capacity", "weight")),
        ["runs_out", child_key],
        parent_keys,
        earlier_capacity=sum_before("capacity"),
        later_weight=sum_after("weight"),
        later_siblings=sum_after(lit(1)),
    ).fillna(0)

    def join_to_siblings(parent_df: DataFrame) -> DataFrame:
        materialized = materialize_join_side(parent_df, "parents")
        return skew_aware_join(
            siblings, materialized, parent_keys, "inner", spread_by=child_key
        )

    rate_estimate = expr("try_divide(budget - earlier_capacity, weight + later_weight)")
    rates = (
        join_to_siblings(parents.select(*parent_keys, col("quota").alias("budget")))
        .groupBy(*parent_keys, "budget")
        .agg(F.max(rate_estimate).alias("per_weight"))
    )
    base_quota = floor(least("capacity", col("per_weight") * col("weight")))
    remainders = (
        join_to_siblings(rates)
        .groupBy(*parent_keys, "budget", "per_weight")
        .agg((least("budget", F.sum("capacity")) - F.sum(base_quota)).alias("spare"))
    )
    gets_extra_token = col("later_siblings") < col("spare")
    return join_to_siblings(materialize(remainders, "spares")).withColumn(
        "quota", base_quota + gets_extra_token.cast("long")
    )


def mix_documents(
    documents: DataFrame, mixture: Mixture, tokenizer_path: str | None = None
) -> DataFrame:
    """Sample documents according to ``mixture``, returning one row per sampled document and epoch.

    Each row has ``doc_id``, the leaf columns, the zero-based ``epoch``, ``n_tokens`` (including the
    end token) and ``taken_tokens``. Only a leaf's last row can be truncated, so that each leaf
    meets its quota exactly.

    A null language or source is treated as empty, and a null text has only the end token. Ties in
    the shuffle order go to the smaller id. See ``deduplicate_by_id`` for null and duplicate ids.
    Extra columns are ignored, including any named ``domain``.
    """
    usage = _compute_document_usage(
        deduplicate_by_id(documents), mixture, tokenizer_path
    )
    last_epoch = col("full_epochs") - (col("last_tokens") == 0).cast("long")
    full_epoch_tokens = when(col("epoch") < col("full_epochs"), col("n_tokens"))
    return (
        usage.filter("kept")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("taken_tokens", coalesce(full_epoch_tokens, "last_tokens"))
        .select("doc_id", *LEVELS, "epoch", "n_tokens", "taken_tokens")
    )


def sample_documents(
    documents: DataFrame, mixture: Mixture, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the documents sampled by a single-epoch mixture, untruncated and with all columns."""
    if mixture.max_epochs > 1:
        raise ValueError(
            "a sample holds each document once; use mix_documents for more epochs"
        )
    return filter_documents(
        documents, lambda df: _compute_document_usage(df, mixture, tokenizer_path)
    )


def _compute_document_usage(
    documents: DataFrame, mixture: Mixture, tokenizer_path: str | None
) -> DataFrame:
    """Compute each document's ``full_epochs`` and its ``last_tokens`` in the partial epoch."""
    token_counts = materialize(
        _count_tokens(documents, mixture, tokenizer_file(tokenizer_path)), "tokens"
    )
    leaves = materialize(
        token_counts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply")), "leaves"
    )
    epochs = allocate_quotas(leaves, mixture).selectExpr(
        *LEVELS, "quota div supply AS full_epochs", "quota % supply AS last_quota"
    )
    # Use enough buckets that even a leaf spanning the whole corpus has several per partition.
    bucket_bits = shuffle_partitions(documents.sparkSession).bit_length() + 2
    bucketed_docs = (
        skew_aware_join(
            token_counts,
            materialize(epochs, "epochs"),
            LEVELS,
            "inner",
            spread_by="doc_id",
        )
        .withColumn("draw", xxhash64(lit(mixture.seed), "full_epochs", "doc_id"))
        .withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    )
    histogram = bucketed_docs.groupBy(*LEVELS, "last_quota", "bucket").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_buckets = materialize(
        _find_quota_cutoffs(histogram, ["bucket"]), "last-buckets"
    )
    cutoff_candidates = skew_aware_join(
        bucketed_docs.drop("last_quota"),
        cutoff_buckets,
        [*LEVELS, "bucket"],
        "inner",
        spread_by="doc_id",
    )
    sort_key = struct("draw", "doc_id")
    cutoffs = _find_quota_cutoffs(cutoff_candidates, ["draw", "doc_id"]).select(
        *LEVELS, sort_key.alias("end"), col("last_quota").alias("end_tokens")
    )
    last_tokens = (
        when(sort_key < col("end"), col("n_tokens"))
        .when(sort_key == col("end"), col("end_tokens"))
        .otherwise(0)
    )
    return (
        skew_aware_join(
            bucketed_docs,
            materialize(cutoffs, "ends"),
            LEVELS,
            "left",
            spread_by="doc_id",
        )
        .withColumn("last_tokens", last_tokens)
        .withColumn("kept", col("full_epochs") + col("last_tokens") > 0)
    )


def _find_quota_cutoffs(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Return the row that exhausts each leaf's ``last_quota``, with the quota left for that row."""
    preceding_rows = (
        Window.partitionBy(*LEVELS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quota = col("last_quota") - coalesce(
        F.sum("n_tokens").over(preceding_rows), lit(0)
    )
    return (
        df.withColumn("last_quota", remaining_quota)
        .filter(col("last_quota").between(1, col("n_tokens")))
        .select(*LEVELS, *order_by, "last_quota")
    )


def _count_tokens(
    documents: DataFrame, mixture: Mixture, tokenizer_path: str
) -> DataFrame:
    def count_batch_tokens(batch: pa.RecordBatch) -> Record:
        _, bounds = encoder_for(tokenizer_path).encode(batch["text"])
        return {"n_tokens": np.diff(bounds) + 1} | {
            key: batch[key] for key in ("doc_id", *LEVELS)
        }

    non_null_columns = map(or_empty, ("lang", "source", "text"))
    df = documents.select(col("doc_id").cast("long"), *non_null_columns)
    domain = _lookup_or_default(col("source"), mixture.domain_of, mixture.other_domain)
    return map_batches(
        repartition_small_input(df.withColumn("domain", domain)),
        count_batch_tokens,
        _TOKEN_COUNT_SCHEMA,
    )


def _lookup_or_default(
    key: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(lookup_map[key], lit(default))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to its own token count with the standard weights, in up to two epochs."""
    return mix_documents(read_corpus(spark, folder), STANDARD_MIXTURE)
