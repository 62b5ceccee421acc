"""Anomaly scoring for pending houses, to find data quality issues that no validation rule covers.

A Chow-Liu tree (1968) is fitted to the loaded houses: each feature is discretized into a few bins
and conditioned on one parent feature, chosen by mutual information. A house's score is its
surprisal in bits under that model, so it is high both for rare values and for unlikely combinations
of common values. The feature that contributes most shows where to investigate.

Values in the same bin can still score differently: outliers add surprisal with their distance from
the inlier range, and rare categorical values, which share a bin, add surprisal by their rarity.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    expm1,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log2,
    signum,
    struct,
    when,
)

from deedflow.functions.numbers import log_bucket
from deedflow.functions.text import all_matching_labels
from deedflow.operators.ordering import with_row_number
from deedflow.register import limits
from deedflow.register.houses import (
    parse_building_year,
    house_rules,
    is_complete_house,
    with_loaded_flag,
)
from deedflow.sources.folder import read_tables
from deedflow.sources.scratch import stage

_MEASURES = ("area", "plot_size", "unit_price")
_CATEGORIES = (
    "number_of_bedroom",
    "number_of_bathroom",
    "year",
    "floor",
    "is_plot_owned",
    "parking_lot_owned",
    "is_single_unit",
)
_FEATURES = (*_MEASURES, *_CATEGORIES)

# Categorical values below this frequency are too rare to estimate their dependence on other features.
_MIN_CATEGORY_FREQUENCY = 0.005
# Bin edges for continuous features, finer in the tails so that outliers fall in low-frequency bins.
_BIN_QUANTILES = (
    0.0005,
    0.005,
    0.03,
    0.1,
    0.2,
    0.3,
    0.4,
    0.5,
    0.6,
    0.7,
    0.8,
    0.9,
    0.97,
    0.995,
    0.9995,
)
# The quantiles that bound a feature's inlier range.
_INLIER_QUANTILES = (0.005, 0.995)
# Features are first log-bucketed at this relative width to bound the size of their histograms.
_BUCKET_WIDTH = 0.004
_MAX_VALUE = 1e30
# Additive smoothing, so that unseen combinations get a large but finite surprisal.
_PSEUDO_COUNT = 1 / 32


@dataclass(frozen=True, eq=False)
class _FeatureBins:
    """A feature's zero-based bin index, number of bins, and within-bin surprisal."""

    number: Column
    count: int
    own_bits: Column


@dataclass(frozen=True, eq=False)
class _TreeEdge:
    """A feature's conditional surprisal, ``bits[parent bin, bin]``. The root is its own parent."""

    feature: str
    given: str
    bits: np.ndarray

    def surprise(self) -> Column:
        cell_index = col(self.given) * self.bits.shape[1] + col(self.feature)
        return (
            _constant_array(self.bits.ravel().tolist())[cell_index]
            + col("_own_bits")[self.feature]
        )


@dataclass(frozen=True, eq=False)
class AnomalyModel:
    """Per-feature binning and a Chow-Liu tree over the binned features."""

    classes: dict[str, _FeatureBins]
    tree: list[_TreeEdge]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "AnomalyModel":
        """Fit to the output of ``build_house_features``. Model size is independent of row count."""
        unpivoted = train_df.unpivot([], list(_FEATURES), "feature", "bucket")
        bucket_counts = (
            unpivoted.groupBy("feature", "bucket").count().toArrow().to_pandas()
        )
        histograms = bucket_counts.set_index("bucket")
        feature_bins = {
            name: _build_feature_bins(
                name, histograms.loc[histograms["feature"] == name, "count"]
            )
            for name in _FEATURES
        }
        return cls(
            feature_bins,
            _build_chow_liu_tree(_count_cooccurrences(train_df, feature_bins)),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the features with ``anomaly_score`` and its top contributor, ``most_unusual``."""
        surprisals = col("_bits")
        feature_names = lit([edge.feature for edge in self.tree])
        score_columns = {
            "anomaly_score": aggregate(surprisals, lit(0.0), lambda acc, x: acc + x),
            "most_unusual": feature_names[
                array_position(surprisals, array_max(surprisals)) - 1
            ],
        }
        within_bin_surprisal = struct(
            *(bins.own_bits.alias(name) for name, bins in self.classes.items())
        )
        return (
            _apply_bins(
                features.withColumn("_own_bits", within_bin_surprisal), self.classes
            )
            .withColumn("_bits", array(*(edge.surprise() for edge in self.tree)))
            .withColumns(score_columns)
            .drop("_bits", "_own_bits", *_FEATURES)
        )


def build_house_features(houses: DataFrame) -> DataFrame:
    """Return ``id``, ``broken_rules`` and the log-bucketed features of each complete house."""
    features = {name: col(name) for name in _FEATURES} | {
        "unit_price": col("house_price") / greatest("area", lit(1)),
        "year": coalesce(parse_building_year(), lit(0)) - limits.MIN_YEAR,
    }

    def bucketize(value: Column) -> Column:
        clamped = greatest(least(value, lit(_MAX_VALUE)), lit(-_MAX_VALUE))
        return log_bucket(clamped, _BUCKET_WIDTH)

    violations = {name: ~rule.holds for name, rule in house_rules().items()}
    return houses.where(is_complete_house()).select(
        "id",
        all_matching_labels(violations).alias("broken_rules"),
        *(
            bucketize(value.cast("double")).alias(name)
            for name, value in features.items()
        ),
    )


def rank_anomalous_houses(houses: DataFrame, target: DataFrame) -> DataFrame:
    """Score and rank the complete houses not in the target, with rank 1 the most anomalous.

    A top-ranked house with empty ``broken_rules`` suggests an issue that no validation rule covers.
    If there are no loaded houses to train on, all houses get the same score.
    """
    features = stage(
        with_loaded_flag(build_house_features(houses), target), "anomaly-features"
    )
    model = AnomalyModel.fit(features.where("is_loaded"))
    scored = model.score(features.where(~col("is_loaded")).drop("is_loaded"))
    ranked = with_row_number(scored, [desc("anomaly_score"), "id"], "anomaly_rank")
    return ranked.select(
        "id", "anomaly_rank", "anomaly_score", "most_unusual", "broken_rules"
    )


def _constant_array(values: Sequence[float]) -> Column:
    """Build an array column from a single literal, which keeps the query plan small."""
    return from_json(lit(json.dumps(values)), "array<double>")


def _build_feature_bins(name: str, histogram: pd.Series) -> _FeatureBins:
    """Build a feature's bins from its histogram of training rows per bucket."""
    if histogram.empty:
        return _FeatureBins(lit(0), 1, lit(0.0))
    histogram = histogram.sort_index()
    cdf = histogram.cumsum() / histogram.sum()
    tail_surprisal = _tail_surprisal(
        name, *histogram.index[cdf.searchsorted(_INLIER_QUANTILES)]
    )
    if name in _CATEGORIES:
        return _build_category_bins(name, histogram, tail_surprisal)
    bin_edges = histogram.index[cdf.searchsorted(_BIN_QUANTILES)].unique()
    # The lowest edge can be a common value, so values below it get a separate bin.
    when_clauses = (
        f"WHEN {name} <= {edge} THEN {i}"
        for i, edge in enumerate([bin_edges[0] - 1, *bin_edges])
    )
    bin_index = expr(f"CASE {' '.join(when_clauses)} ELSE {len(bin_edges) + 1} END")
    return _FeatureBins(bin_index, len(bin_edges) + 2, tail_surprisal)


def _build_category_bins(
    name: str, histogram: pd.Series, tail_surprisal: Column
) -> _FeatureBins:
    """Build one bin per common value, with bin 0 shared by all rare and unseen values."""
    counts = histogram.sort_values(ascending=False, kind="stable")
    is_common = counts >= _MIN_CATEGORY_FREQUENCY * counts.sum()
    rare_bin_count = counts[~is_common].sum() + 1
    rare_surprisals = np.log2(rare_bin_count / counts).mask(is_common, 0.0)
    rank = array_position(_constant_array(counts.index.tolist()), col(name)).cast("int")
    within_bin_surprisal = _constant_array(
        [np.log2(2 * rare_bin_count), *rare_surprisals]
    )[rank]
    num_common = int(is_common.sum())
    return _FeatureBins(
        when(rank <= num_common, rank).otherwise(0),
        num_common + 1,
        within_bin_surprisal + tail_surprisal,
    )


def _tail_surprisal(name: str, *inlier_bounds: float) -> Column:
    """Return a heavy-tailed surprisal: two bits per doubling of distance from the inlier range."""
    low, high = (
        np.sign(inlier_bounds) * np.expm1(np.abs(inlier_bounds) * _BUCKET_WIDTH)
    ).tolist()
    value = signum(name) * expm1(F.abs(name) * _BUCKET_WIDTH)
    distance = greatest(low - value, value - high, lit(0.0))
    return 2 * log2(1 + 16 * distance / max(high - low, 1))


def _apply_bins(
    features: DataFrame, feature_bins: Mapping[str, _FeatureBins]
) -> DataFrame:
    return features.withColumns(
        {name: bins.number for name, bins in feature_bins.items()}
    )


def _count_cooccurrences(
    train_df: DataFrame, feature_bins: Mapping[str, _FeatureBins]
) -> dict[tuple[str, str], np.ndarray]:
    """Return a smoothed contingency table of bin counts for each ordered pair of features."""
    pairs = list(combinations(_FEATURES, 2))
    shapes = [
        (feature_bins[first].count, feature_bins[second].count)
        for first, second in pairs
    ]
    offsets = list(accumulate((height * width for height, width in shapes), initial=0))
    cell_indices = (
        expr(f"{offset} + {first} * {width} + {second}")
        for (first, second), (_, width), offset in zip(pairs, shapes, offsets)
    )
    cells_df = _apply_bins(train_df, feature_bins).select(
        explode(array(*cell_indices)).alias("cell")
    )
    observed = cells_df.groupBy("cell").count().toArrow()
    counts = np.full(offsets[-1], _PSEUDO_COUNT)
    counts[observed["cell"].to_numpy()] += observed["count"].to_numpy()
    tables = dict(
        zip(
            pairs, map(np.reshape, np.split(counts, offsets[1:-1]), shapes), strict=True
        )
    )
    return tables | {
        (second, first): table.T for (first, second), table in tables.items()
    }


def _build_chow_liu_tree(
    counts: Mapping[tuple[str, str], np.ndarray],
) -> list[_TreeEdge]:
    """Build the maximum spanning tree of the features, weighted by mutual information."""
    root, other = _FEATURES[:2]
    marginal_counts = np.tile(
        counts[root, other].sum(axis=1), (len(counts[root, other]), 1)
    )
    tree = {root: _TreeEdge(root, root, _conditional_surprisal(marginal_counts))}
    while len(tree) < len(_FEATURES):
        candidate_edges = [
            pair for pair in counts if pair[0] in tree and pair[1] not in tree
        ]
        parent, feature = max(
            candidate_edges, key=lambda pair: _mutual_information(counts[pair])
        )
        tree[feature] = _TreeEdge(
            feature, parent, _conditional_surprisal(counts[parent, feature])
        )
    return list(tree.values())


def _conditional_surprisal(counts: np.ndarray) -> np.ndarray:
    return -np.log2(counts / counts.sum(axis=1, keepdims=True))


def _mutual_information(counts: np.ndarray) -> float:
    joint = counts / counts.sum()
    return float(
        (joint * np.log2(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))).sum()
    )


def house_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pending houses by anomaly score against loaded ones, to find unforeseen data issues."""
    return rank_anomalous_houses(
        *read_tables(spark, data_dir, "houses", "loaded_houses")
    )
