"""Test that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, expr, lit, pmod

from deedflow.monitoring import sketches
from deedflow.operators.id_screen import (
    ID_SUMMARY_SCHEMA,
    flag_candidate_ids,
    build_id_summary,
)
from deedflow.plans.generate import make_houses
from deedflow.quality.reconcile import inspection_sample, sample_per_day
from deedflow.sources.folder import read_table
from tests.rows import (
    read_complete_houses,
    collect_sorted_dicts,
    get_formatted_plan,
    read_rows,
    create_table,
    values,
)


def count_rows_per_day(folder):
    rows_by_day = defaultdict(list)
    for row in read_rows(folder, "loaded_houses"):
        rows_by_day[row["time_stamp"].date()].append(row)
    return dict(sorted(rows_by_day.items()))


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_approx_percentile(estimate, sorted_prices):
    min_rank = bisect_left(sorted_prices, estimate["price"]) + 1
    max_rank = bisect_right(sorted_prices, estimate["price"])
    target_rank = estimate["percent"] * len(sorted_prices) / 100
    tolerance = len(sorted_prices) / 1000 + 1
    assert estimate["house_count"] == len(sorted_prices)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def assert_heavy_hitter_owners(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        owner for owner, count in exact_counts.items() if count >= 0.005 * total
    } <= {row["owner_id"] for row in estimates}
    for row in estimates:
        assert exact_counts[row["owner_id"]] >= 0.004 * total
        assert (
            abs(row["estimated_houses"] - exact_counts[row["owner_id"]]) <= total / 1000
        )
        assert row["owned_rows"] == total


def test_daily_and_cumulative_distinct_counts(spark, any_folder):
    estimates = collect_sorted_dicts(sketches.approx_target_counts(spark, any_folder))
    cumulative_rows = []
    for estimate, (day, rows) in zip(
        estimates, count_rows_per_day(any_folder).items(), strict=True
    ):
        cumulative_rows += rows
        assert (estimate["day"], estimate["target_rows"]) == (day, len(rows))
        for name, column in (("ids", "id"), ("owners", "person_id")):
            assert_close(estimate[f"day_{name}"], len({row[column] for row in rows}))
            assert_close(
                estimate[f"{name}_so_far"],
                len({row[column] for row in cumulative_rows}),
            )


def test_distinct_counts_over_date_range(spark, sample_folder):
    first_day = date(2025, 12, 10)
    last_day = date(2025, 12, 20)
    loaded_rows = read_rows(sample_folder, "loaded_houses")
    rows = [
        row for row in loaded_rows if first_day <= row["time_stamp"].date() <= last_day
    ]
    sketches_df = sketches.build_daily_sketches(
        read_table(spark, sample_folder, "loaded_houses")
    )
    estimate = sketches.estimate_distinct_in_range(
        sketches_df, first_day, last_day
    ).first()
    assert_close(estimate.ids, len({row["id"] for row in rows}))
    assert_close(estimate.owners, len({row["person_id"] for row in rows}))


def test_price_percentiles(spark, any_folder):
    prices_by_year = defaultdict(list)
    for row in read_complete_houses(any_folder):
        prices_by_year[row["year"]].append(row["house_price"])
    estimates = collect_sorted_dicts(sketches.approx_price_quantiles(spark, any_folder))
    expected_keys = [
        (year, percent)
        for year in sorted(prices_by_year)
        for percent in (1, 25, 50, 75, 99)
    ]
    assert [(row["year"], row["percent"]) for row in estimates] == expected_keys
    for estimate in estimates:
        assert_approx_percentile(estimate, sorted(prices_by_year[estimate["year"]]))


def test_price_percentiles_beyond_sketch_capacity(spark):
    overrides = {
        "year": lit("2010"),
        "owner_id": lit(1),
        "house_price": col("id") + 2**62,
    }
    houses_df = make_houses(spark, 8000, seed=0).withColumns(overrides)
    for estimate in collect_sorted_dicts(
        sketches.estimate_price_percentiles(houses_df)
    ):
        assert_approx_percentile(estimate, range(2**62 + 1, 2**62 + 1 + 8000 * 130))


def test_heavy_hitter_owners(spark, any_folder):
    owner_ids = (row["owner_id"] for row in read_rows(any_folder, "houses"))
    counts = Counter(owner_id for owner_id in owner_ids if owner_id is not None)
    assert_heavy_hitter_owners(
        collect_sorted_dicts(sketches.approx_heavy_owners(spark, any_folder)), counts
    )


def test_heavy_hitter_owners_beyond_sketch_capacity(spark):
    owner_expr = "CASE WHEN id % 200 < 60 THEN -(id % 200) WHEN id % 251 = 0 THEN -99 ELSE id END"
    houses_df = spark.range(1_000_000, numPartitions=300).select(
        expr(owner_expr).alias("owner_id")
    )
    counts = Counter(houses_df.toArrow()["owner_id"].to_pylist())
    assert_heavy_hitter_owners(
        collect_sorted_dicts(sketches.find_frequent_owners(houses_df)), counts
    )


def test_id_filter_has_no_false_negatives(spark, any_folder):
    loaded_ids = {row["id"] for row in read_rows(any_folder, "loaded_houses")}
    actual = values(
        sketches.approx_loaded_id_screen(spark, any_folder), "id", "maybe_loaded"
    )
    complete_ids = sorted(row["id"] for row in read_complete_houses(any_folder))
    assert [house_id for house_id, _ in actual] == complete_ids
    assert all(
        maybe_loaded for house_id, maybe_loaded in actual if house_id in loaded_ids
    )
    unloaded_flags = [
        maybe_loaded for house_id, maybe_loaded in actual if house_id not in loaded_ids
    ]
    assert sum(unloaded_flags) <= len(unloaded_flags) / 100 + 10


def build_small_summary(target_df):
    summary_table = create_table(target_df.sparkSession, ID_SUMMARY_SCHEMA)
    summary_table.create(build_id_summary(target_df))
    size_bytes = sum(
        path.stat().st_size for path in Path(summary_table.location).iterdir()
    )
    assert size_bytes <= 4 * target_df.count() + 4096
    return summary_table.read()


def test_stored_id_summary_is_within_size_limit(spark, any_folder):
    build_small_summary(read_table(spark, any_folder, "loaded_houses"))


@pytest.mark.parametrize(
    ("per_word", "most_false"), [(1, 0.01), (4, 0.01), (5, 0), (60, 0)]
)
def test_id_filter_false_positive_rate_by_bitmap_density(
    spark, as_if_large, per_word, most_false
):
    ids_df = spark.range(64 * 3000).selectExpr(
        "shiftleft(xxhash64(id div 64), 6) + id % 64 AS id"
    )
    is_member = pmod("id", lit(64)) < per_word
    flagged_df = flag_candidate_ids(
        ids_df, build_small_summary(ids_df.filter(is_member)), "maybe"
    )
    positive_rates = dict(
        flagged_df.groupBy(is_member).agg(avg(col("maybe").cast("int"))).collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] <= most_false
    assert "Exchange" not in get_formatted_plan(flagged_df).partition("Generate")[0]


def test_sample_has_up_to_twenty_distinct_ids_per_day(spark, any_folder):
    ids_by_day = {
        day: {row["id"] for row in rows}
        for day, rows in count_rows_per_day(any_folder).items()
    }
    actual = values(
        inspection_sample(spark, any_folder), "day", "sample_no", "day_ids", "id"
    )
    assert [row[:3] for row in actual] == [
        (day, index + 1, len(ids))
        for day, ids in ids_by_day.items()
        for index in range(min(20, len(ids)))
    ]
    assert len(
        {(day, house_id) for day, *_, house_id in actual if house_id in ids_by_day[day]}
    ) == len(actual)


def test_sample_is_deterministic_and_unbiased_by_duplicates(spark):
    day = expr("timestamp_ntz '2020-01-01' + make_dt_interval(int(id div 100))")
    target_df = spark.range(50_000).withColumns(
        {"id": expr("least(id % 100, 39)"), "time_stamp": day}
    )
    sampled_rows = collect_sorted_dicts(sample_per_day(target_df, seed=5))
    assert sampled_rows == collect_sorted_dicts(
        sample_per_day(target_df.repartition(3), seed=5)
    )
    assert sampled_rows != collect_sorted_dicts(sample_per_day(target_df, seed=6))
    sample_counts = Counter(row["id"] for row in sampled_rows)
    assert all(200 < sample_counts[house_id] < 300 for house_id in range(40))
