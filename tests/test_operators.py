"""Test operators against brute-force references and check partition balance under key skew."""

import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, xxhash64
from pyspark.sql.types import IntegerType, LongType, StringType

from deedflow.functions.numbers import fits_field_type
from deedflow.operators import id_sets, skew
from deedflow.operators.bloom import build_filter, might_contain, with_blocks
from deedflow.operators.claims import find_rejected_claimants
from deedflow.operators.components import connected_components
from deedflow.operators.conform import conform_to_schema
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.keys import (
    collect_within_batches,
    deduplicate_within_batches,
    top_n_per_key,
)
from deedflow.operators.near_matches import find_pairs_within_one_edit
from deedflow.operators.ordering import (
    max_before,
    min_after,
    with_row_number,
    running,
    sum_after,
    sum_before,
)
from deedflow.operators.quantiles import (
    median,
    quantile,
    quantiles_per_group,
    rank_distinct_values,
)
from deedflow.operators.skew import find_hot_keys, apply_with_skew_split
from deedflow.operators.sliding import sliding_sums_per_row, with_sliding_sums
from deedflow.schemas import build_schema
from deedflow.session import create_local_df
from tests.rows import (
    collect_sorted_dicts,
    largest_partition_fraction,
    get_formatted_plan,
    settings,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_long_df(spark, column_names, rows):
    return create_local_df(
        spark, rows, build_schema(**dict.fromkeys(column_names.split(), LongType()))
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(30_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, skewed, how):
    right_df = spark.range(0, 30_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("tag")
    )
    joined_df = skew_aware_join(skewed, right_df, ["key"], how, spread_by="id")
    assert collect_sorted_dicts(joined_df) == collect_sorted_dicts(
        skewed.join(right_df, "key", how)
    )


def test_skew_aware_join_spreads_hot_keys_across_partitions(spark, skewed):
    right_df = spark.range(30_000).select(col("id").alias("key"))
    assert len(find_hot_keys(skewed, ["key"]).hashes) == 2
    assert largest_partition_fraction(skewed.join(right_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(
            skew_aware_join(skewed, right_df, ["key"], "left", spread_by="id")
        )
        < 1 / 4
    )


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark):
    df = spark.range(3_000_000).select((col("id") % 1500).alias("key"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "shuffle_partitions", lambda session: 20_000)
        assert len(find_hot_keys(df, ["key"]).hashes) == 1500


def test_skew_aware_join_rejects_join_types_that_would_duplicate_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(skewed, skewed, ["key"], "full", spread_by="id")


def test_skew_split_applies_hot_transform_only_to_hot_keys(skewed):
    def make_flag_transform(is_hot):
        return lambda df: df.withColumn("is_hot", lit(is_hot))

    flagged_df = apply_with_skew_split(
        skewed, ["key"], make_flag_transform(False), make_flag_transform(True)
    )
    assert values(flagged_df, "id", "is_hot") == [
        (n, n % 3 != 1) for n in range(30_000)
    ]


@pytest.mark.parametrize(("keys", "is_broadcast"), [(10, True), (100_000, False)])
def test_materialized_join_side_is_broadcast_only_when_small(
    spark, skewed, keys, is_broadcast
):
    summary_df = (
        spark.range(100_000).select(xxhash64(col("id") % keys).alias("key")).distinct()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50kb"}):
        joined_df = skewed.join(
            materialize_join_side(summary_df, "keys"), "key", "left"
        )
        assert ("BroadcastHashJoin" in get_formatted_plan(joined_df)) == is_broadcast


def test_id_bitmap_membership_is_exact(spark):
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    member_ids = sorted(
        {*boundary_ids, *random.Random(1).sample(range(-300, 300), 200)}
    )
    bitmap = id_sets.build_id_bitmap(
        make_long_df(spark, "id", [[n] for n in member_ids * 2])
    )
    candidates_df = make_long_df(
        spark, "id", [[n] for n in {*boundary_ids, 2**63 - 2, *range(-400, 400)}]
    )
    assert values(id_sets.explode_bitmap(bitmap), "id") == member_ids
    assert values(id_sets.filter_by_bitmap(candidates_df, bitmap), "id") == member_ids
    assert (
        values(
            id_sets.flag_ids_in_bitmap(candidates_df, bitmap, "found").where("found"),
            "id",
        )
        == member_ids
    )


@pytest.mark.parametrize("top", [10**6, 2**63 - 1])
def test_id_range_filter_covers_all_ids_and_excludes_large_gaps(spark, top):
    ids = [-(2**63), top - 900_000, top - 500_000, *range(top - 999, top + 1)]
    range_filter = id_sets.build_id_range_filter(
        make_long_df(spark, "id", zip([None, *ids]))
    )
    gap_ids = [top - 700_000, top - 100_000]
    assert (
        values(make_long_df(spark, "id", zip(ids + gap_ids)).where(range_filter), "id")
        == ids
    )


def test_flag_shared_ids_avoids_shuffle_when_few_ids_are_missing_from_large_table(
    spark,
):
    df = spark.range(50_000).selectExpr("xxhash64(id) AS id", "id AS place")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        flagged_df = id_sets.flag_shared_ids(df, df.where("place >= 3"), "is_shared")
        assert "hashpartitioning" not in get_formatted_plan(flagged_df)
        assert values(flagged_df.where("NOT is_shared"), "place") == [0, 1, 2]


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_aggregates_span_partitions(spark, groups):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, 1, 1, 1, position]),
            position,
            rng.choice([None, *range(-5, 50)]),
        )
        for position in range(400)
    ]
    aggregates = {"a": sum_before, "b": sum_after, "c": max_before, "d": min_after}
    result_df = running(
        make_long_df(spark, "team place value", rows),
        ["place"],
        groups,
        **{name: aggregate("value") for name, aggregate in aggregates.items()},
    )
    expected = []
    for team, position, _ in rows:
        group_rows = [
            (p, v) for t, p, v in rows if v is not None and (not groups or t == team)
        ]
        before, after = [v for p, v in group_rows if p < position], [
            v for p, v in group_rows if p > position
        ]
        sums = [sum(frame) if frame else None for frame in (before, after)]
        expected.append(
            (position, *sums, max(before, default=None), min(after, default=None))
        )
    assert values(result_df, "place", *aggregates) == expected


def test_running_spreads_single_group_across_partitions(spark):
    assert (
        largest_partition_fraction(
            running(spark.range(20_000), ["id"], total=sum_before("id"))
        )
        < 1 / 3
    )


def test_row_numbers_are_ordered_and_consecutive(spark):
    keys = sorted({(random.Random(n).choice([1, n]), n) for n in range(500)})
    result_df = with_row_number(
        make_long_df(spark, "a b", keys[::-1]), ["a", "b"], "n", start=2**40
    )
    assert values(result_df, "a", "b", "n") == [
        (*key, 2**40 + n) for n, key in enumerate(keys)
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    values_by_team = {
        size: sorted(rng.randint(0, size) for _ in range(size))
        for size in (1, 2, 7, 600)
    }
    df = make_long_df(
        spark,
        "team value",
        [(t, v) for t, samples in values_by_team.items() for v in samples],
    )
    probabilities = [Fraction(1, 4), Fraction(1, 2), Fraction(99, 100)]
    ranked_by_team = rank_distinct_values(df, ["team"], ["value"]).groupBy("team")
    result_df = ranked_by_team.agg(
        median("value"), *(quantile("value", p) for p in probabilities)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (
            n,
            statistics.median(samples),
            *(samples[math.ceil(p * n) - 1] for p in probabilities),
        )
        for n, samples in values_by_team.items()
    ]


def test_bucketed_quantiles_are_exact(spark):
    team_expr = "CASE WHEN id < 500 THEN int(sqrt(id)) ELSE -1 - id % 3 END"
    value_expr = (
        "CASE team WHEN -1 THEN id WHEN -2 THEN id % 7 ELSE tan(xxhash64(id)) END"
    )
    df = spark.range(300_000, numPartitions=20).withColumn("team", expr(team_expr))
    df = df.withColumn("value", expr(value_expr))
    probabilities = {
        "top": Fraction(1),
        "low": Fraction(1, 4),
        "close": Fraction(2501, 10_000),
    }
    values_by_team = df.toPandas().groupby("team")["value"].apply(sorted)
    result_df = quantiles_per_group(df, ["team"], "value", "id", **probabilities)
    assert values(result_df, "team", *probabilities) == [
        (
            team,
            *(samples[math.ceil(p * len(samples)) - 1] for p in probabilities.values()),
        )
        for team, samples in values_by_team.items()
    ]


@pytest.mark.parametrize("offsets", [(-5, 5), (-24, -1), (3, 700)])
def test_sliding_sums_span_bucket_boundaries(spark, offsets):
    positions = sorted(random.Random(4).sample(range(-1100, 1100), 900))
    df = make_long_df(
        spark, "place value", [(position, position**2) for position in positions]
    )
    assert values(
        with_sliding_sums(df, "place", offsets, total="value"), "place", "total"
    ) == [
        (
            position,
            sum(p**2 for p in positions if offsets[0] <= p - position <= offsets[1]),
        )
        for position in positions
    ]


def test_sliding_sums_per_row_spreads_hot_group_across_partitions(spark):
    rows = [(n, 0 if n % 2 else n // 20, n % 7) for n in range(20_000)]
    row_counts = Counter((team, position) for _, team, position in rows)
    sums_df = sliding_sums_per_row(
        make_long_df(spark, "id team place", rows),
        "place",
        (-1, 1),
        ["team"],
        "id",
        near=lit(1),
    )
    assert values(sums_df, "id", "near") == [
        (n, sum(row_counts[team, position + offset] for offset in (-1, 0, 1)))
        for n, team, position in rows
    ]
    assert largest_partition_fraction(sums_df.where("near > 0")) < 1 / 4


def test_top_n_per_key_limits_rows_before_shuffle(skewed):
    top_df = top_n_per_key(skewed, ["key"], [desc("id")], 2, rank="rank")
    assert "row_number(), 2, Partial" in get_formatted_plan(top_df)
    assert values(top_df.where("key = 0"), "rank", "id") == [(1, 29_997), (2, 29_994)]


def test_deduplicate_within_batches_keeps_every_key_with_few_duplicates(skewed):
    df = skewed.select((col("key") + 2**62).alias("key"))
    key_counts = Counter(values(deduplicate_within_batches(df, ["key"]), "key"))
    assert list(key_counts) == values(df.distinct(), "key")
    assert max(key_counts.values()) <= 3 + df.rdd.getNumPartitions()


def test_collect_within_batches_keeps_every_value_and_bounds_array_size(spark):
    pairs = [(2**62 + 1, n) for n in range(2000)] + [(None, 1), (None, 1), (2, None)]
    df = create_local_df(
        spark, pairs, build_schema(key=LongType(), id=LongType())
    ).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        collected_df = collect_within_batches(df, "key", "id", "ids")
        assert values(collected_df, F.size("ids")) == [1, 2, 500, 500, 500, 500]
        assert values(collected_df, "key", explode("ids")) == values(df, "key", "id")
        assert collect_within_batches(df.limit(0), "key", "id", "ids").isEmpty()


def test_connected_components_on_long_chain_large_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 7000)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)),
    ]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = connected_components(make_long_df(spark, "node root", edges))
    assert values(result_df, "node", "root") == sorted(
        (n, r) for n, r in labels.items() if n != r
    )


def get_rejected_sequentially(keys_by_claimant):
    claimed_keys, rejected = set(), []
    for claimant, keys in sorted(keys_by_claimant.items()):
        if claimed_keys & keys:
            rejected.append(claimant)
        else:
            claimed_keys |= keys
    return rejected


def get_rejected_with_spark(spark, keys_by_claimant):
    rows = [
        (claimant, key) for claimant, keys in keys_by_claimant.items() for key in keys
    ]
    excluded_rows = [(-1, key) for key in {key for _, key in rows}]
    claims_df = make_long_df(spark, "claimant key", rows + excluded_rows)
    return values(
        find_rejected_claimants(claims_df, make_long_df(spark, "claimant", [[-1]])),
        "claimant",
    )


def test_rejected_claimants_match_sequential_result_with_long_chain_and_hot_key(spark):
    rng = random.Random(6)
    keys_by_claimant = {n: {n, n + 1} for n in range(3000)}
    keys_by_claimant |= {n: {-1, rng.randrange(3000)} for n in range(3000, 5000)}
    keys_by_claimant |= {
        n: set(rng.sample(range(9000, 9300), 3)) for n in range(5000, 5200)
    }
    keys_by_claimant |= {n: {n, n + 1, n + 2} for n in range(6000, 6025)}
    assert get_rejected_with_spark(
        spark, keys_by_claimant
    ) == get_rejected_sequentially(keys_by_claimant)


def test_hot_key_claims_are_not_collected_into_one_task(spark, monkeypatch):
    monkeypatch.delattr("deedflow.operators.claims._refused_in_turn")
    monkeypatch.delattr("deedflow.operators.claims._window_totals")
    monkeypatch.setattr("deedflow.operators.claims._CLAIMS_PER_TASK", 100)
    keys_by_claimant = {n: {-1, n // 2} for n in range(3000)}
    assert get_rejected_with_spark(
        spark, keys_by_claimant
    ) == get_rejected_sequentially(keys_by_claimant)


def is_one_edit_apart(a, b):
    longer, shorter = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def make_text_df(spark, rows):
    return create_local_df(
        spark, rows, build_schema(id=LongType(), block=LongType(), text=StringType())
    )


def test_near_matches_equal_brute_force_comparison(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("ab😀", k=rng.randint(0, 5))) for _ in range(250)]
    words += ["ab"] * 600 + ["x" * 3000 + "y", "x" * 3000 + "z", "y" + "x" * 3000]
    rows = [
        (n, int(len(word) < 9 and n % 7 == 0), word) for n, word in enumerate(words)
    ]
    assert values(
        find_pairs_within_one_edit(make_text_df(spark, rows)),
        "id_a",
        "id_b",
        "distance",
    ) == [
        (id_a, id_b, int(a != b))
        for (id_a, block_a, a), (id_b, block_b, b) in combinations(rows, 2)
        if block_a == block_b and (a == b or is_one_edit_apart(a, b))
    ]


def test_near_matches_find_edits_at_string_and_chunk_boundaries(spark):
    original = "".join(random.Random(8).choices("abcdefgh😀", k=2048))
    words = [original]
    for position in (0, 1022, 1023, 1024, 2047, 2048):
        prefix = original[:position]
        suffix = original[position:]
        words += [prefix + "+" + suffix, prefix + "*" + suffix[1:], prefix + suffix[1:]]
    rows = [(n, 0, word) for n, word in enumerate(words)]
    assert values(
        find_pairs_within_one_edit(make_text_df(spark, rows)), "id_a", "id_b"
    ) == [
        (id_a, id_b)
        for (id_a, _, a), (id_b, _, b) in combinations(rows, 2)
        if a == b or is_one_edit_apart(a, b)
    ]


def test_near_matches_spread_pairs_of_frequent_string_across_partitions(spark):
    duplicates_df = make_text_df(spark, [(n, 0, "a") for n in range(3000)])
    assert largest_partition_fraction(find_pairs_within_one_edit(duplicates_df)) < 1 / 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(0, 200_000, 2)
    probe_df = with_blocks(
        spark.range(200_000), "id", build_filter(members_df, "id", "id", 100_000)
    )
    hits_by_parity = dict(
        probe_df.where(might_contain("id")).groupBy(col("id") % 2).count().collect()
    )
    assert hits_by_parity[0] == 100_000
    assert hits_by_parity[1] < 300


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_to_schema_raises_on_values_rejected_by_fits_field_type(spark, ansi):
    narrow_schema = build_schema(b=IntegerType(), a=LongType())
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_long_df(spark, "a b", [(1, None), (2, 2**31 - 1), (3, 2**31)])
        assert collect_sorted_dicts(
            conform_to_schema(
                df.where(fits_field_type(narrow_schema["b"])), narrow_schema
            )
        ) == [
            {"b": None, "a": 1},
            {"b": 2**31 - 1, "a": 2},
        ]
        with pytest.raises(SparkRuntimeException, match="b does not fit int"):
            conform_to_schema(df, narrow_schema).collect()
