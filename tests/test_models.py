"""Test the models against NumPy baselines on held-out houses."""

import random
import re

import numpy as np
import pytest

from deedflow.models.anomalies import house_anomaly_scores, rank_anomalous_houses
from deedflow.models.districts import birthplace_clusters
from deedflow.models.expected_prices import price_model, price_pending_houses
from deedflow.models.single_units import fill_single_unit_flags, predict_single_units
from deedflow.plans.generate import make_houses
from deedflow.plans.persons import flatten_persons
from deedflow.schemas import HOUSES_SCHEMA, TARGET_SCHEMA
from tests.rows import (
    read_complete_houses,
    collect_sorted_dicts,
    create_df,
    house,
    loaded_house,
    read_rows,
    values,
)


def read_loaded_ids(folder):
    return {row["id"] for row in read_rows(folder, "loaded_houses")}


def build_design_matrix(rows, features):
    return np.array(
        [[1, *(float(row[name]) for name in features.split())] for row in rows]
    )


def column_to_array(rows, column):
    return np.array([float(row[column]) for row in rows])


def make_target_df(spark, ids):
    return create_df(spark, TARGET_SCHEMA, [loaded_house(house_id) for house_id in ids])


def test_birthplace_clusters_match_numpy_kmeans(spark, any_folder):
    geocoded_df = flatten_persons(spark, any_folder).dropna(
        subset=["birth_lat", "birth_long"]
    )
    coordinates = values(geocoded_df, "birth_lat", "birth_long")
    in_bounds = [
        (lat, long)
        for lat, long in coordinates
        if 35.6 <= lat <= 35.8 and 51.24 <= long <= 51.5
    ]
    points = np.array(in_bounds).reshape(-1, 2)
    centroids = np.array(
        [(35.6 + i / 21, 51.24 + j / 19) for i in (1, 2, 3) for j in (1, 2, 3, 4)]
    )
    for _ in range(10):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster_id in set(labels):
            centroids[cluster_id] = points[labels == cluster_id].mean(axis=0)
    actual = collect_sorted_dicts(birthplace_clusters(spark, any_folder))
    assert [row["person_count"] for row in actual] == list(
        np.bincount(labels, minlength=12)
    )
    np.testing.assert_allclose(
        build_design_matrix(actual, "centre_lat centre_long")[:, 1:],
        centroids,
        rtol=1e-12,
    )


def test_price_model_rmse_matches_least_squares_baseline(spark, any_folder):
    def has_valid_features(row):
        year = int(row["year"]) if re.fullmatch("[0-9]{4}", row["year"]) else 0
        in_range = 60 <= row["area"] <= 200 and 0 <= row["floor"] <= 10
        is_valid_year = 2000 <= year <= row["time_stamp"].year
        return in_range and is_valid_year and 0 <= row["parking_lot_owned"] <= 5

    valid_rows = list(filter(has_valid_features, read_complete_houses(any_folder)))
    loaded_ids = read_loaded_ids(any_folder)
    predictions = {
        row["id"]: row for row in collect_sorted_dicts(price_model(spark, any_folder))
    }
    assert predictions.keys() == {row["id"] for row in valid_rows} - loaded_ids
    inliers = [
        row for row in valid_rows if 70 <= row["house_price"] / row["area"] <= 180
    ]
    train = [row for row in inliers if row["id"] in loaded_ids]
    test = [
        row | predictions[row["id"]] for row in inliers if row["id"] not in loaded_ids
    ]
    if test:
        features = "area floor parking_lot_owned year is_plot_owned is_single_unit"
        weights = np.linalg.lstsq(
            build_design_matrix(train, features), column_to_array(train, "house_price")
        )[0]
        baseline_rmse, model_rmse = (
            np.sqrt(np.mean((prices - column_to_array(test, "house_price")) ** 2))
            for prices in (
                build_design_matrix(test, features) @ weights,
                column_to_array(test, "expected_price"),
            )
        )
        assert model_rmse <= 1.001 * baseline_rmse


def test_saved_price_model_is_reused_by_later_runs(spark, tmp_path):
    houses_df = create_df(
        spark,
        HOUSES_SCHEMA,
        [house(n, area=n, house_price=100 * n) for n in range(60, 70)],
    )
    for loaded_ids in (range(60, 69), []):
        price_result = price_pending_houses(
            houses_df, make_target_df(spark, loaded_ids), str(tmp_path / "model")
        )
        assert values(price_result.rows.filter("id = 69"), "expected_price") == [
            pytest.approx(6900)
        ]
        assert price_result.root_mean_squared_error < 0.01


def test_single_unit_brier_score_matches_logistic_regression_baseline(
    spark, any_folder
):
    def has_valid_features(row):
        in_range = row["area"] in range(60, 201) and row["plot_size"] in range(61)
        return in_range and row["floor"] in (0, 1) and row["is_plot_owned"] is not None

    valid_rows = list(filter(has_valid_features, read_rows(any_folder, "houses")))
    loaded_ids = read_loaded_ids(any_folder)
    labelled_rows = [row for row in valid_rows if row["is_single_unit"] is not None]
    train = [row for row in labelled_rows if row["id"] in loaded_ids]
    predictions = {
        row["id"]: row
        for row in collect_sorted_dicts(fill_single_unit_flags(spark, any_folder))
    }
    assert predictions.keys() == {row["id"] for row in valid_rows} - {
        row["id"] for row in train
    }
    if test := [
        row | predictions[row["id"]]
        for row in labelled_rows
        if row["id"] not in loaded_ids
    ]:
        features = "area plot_size is_plot_owned"
        x = build_design_matrix(train, features)
        y = column_to_array(train, "is_single_unit")
        weights = np.zeros(4)
        for _ in range(15):
            p = 1 / (1 + np.exp(-x @ weights))
            weights += np.linalg.lstsq((x.T * (p * (1 - p))) @ x, x.T @ (y - p))[0]
        baseline_probs = 1 / (
            1 + np.exp(-build_design_matrix(test, features) @ weights)
        )
        baseline_brier, model_brier = (
            np.mean((p - column_to_array(test, "is_single_unit")) ** 2)
            for p in (baseline_probs, column_to_array(test, "probability"))
        )
        assert model_brier <= baseline_brier + 0.001


@pytest.mark.parametrize(
    ("loaded", "price", "probability"),
    [([], None, None), ([1], 12_000, 0), ([2], 12_000, 1)],
)
def test_models_with_zero_or_one_training_row(
    spark, tmp_path, loaded, price, probability
):
    houses_df = create_df(
        spark,
        HOUSES_SCHEMA,
        [house(1), house(2, is_single_unit=True), house(3, area=150)],
    )
    price_result = price_pending_houses(
        houses_df, make_target_df(spark, loaded), str(tmp_path / "model")
    )
    single_unit_result = predict_single_units(houses_df, make_target_df(spark, loaded))
    assert values(price_result.rows.filter("id = 3"), "expected_price") == [price]
    assert values(single_unit_result.rows.filter("id = 3"), "probability") == [
        probability
    ]


def test_pending_houses_get_finite_scores_and_unique_ranks(spark, any_folder):
    actual = values(
        house_anomaly_scores(spark, any_folder), "anomaly_rank", "anomaly_score", "id"
    )
    pending_ids = {
        row["id"] for row in read_complete_houses(any_folder)
    } - read_loaded_ids(any_folder)
    scores = [score for _, score, _ in actual]
    assert {house_id for *_, house_id in actual} == pending_ids
    assert [rank for rank, *_ in actual] == list(range(1, len(pending_ids) + 1))
    assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_injected_anomalies_rank_highest_even_if_individual_values_are_common(spark):
    # In this synthetic data, bedroom count is correlated with area, which no validation rule covers.
    houses = [
        row | {"owner_id": 1, "number_of_bedroom": float(row["area"] // 50)}
        for row in collect_sorted_dicts(make_houses(spark, 150, seed=3))
    ]
    anomalies = [
        {"area": 65, "house_price": 8000, "number_of_bedroom": 3.0},
        {"floor": 8, "is_single_unit": True, "is_plot_owned": False},
        {"year": "20x7"},
        {"number_of_bathroom": 1.75},
        {"house_price": 1_500_000},
    ]
    injected_rows = random.Random(0).sample(houses[18_000:], 4 * len(anomalies))
    for row, anomaly in zip(injected_rows, anomalies * 4):
        row.update(anomaly)
    ranked_df = rank_anomalous_houses(
        create_df(spark, HOUSES_SCHEMA, houses), spark.range(18_001)
    )
    top_ids = set(
        values(ranked_df.filter(f"anomaly_rank <= {1.5 * len(injected_rows)}"), "id")
    )
    assert {row["id"] for row in injected_rows} <= top_ids


def test_anomaly_score_increases_with_deviation_and_rarity(spark):
    train = [house(n, plot_size=n % 61, year=str(1980 + n % 40)) for n in range(6000)]
    train += [
        house(6000 + n, number_of_bathroom=1.25 if n < 9 else 1.75) for n in range(10)
    ]
    overrides = [
        *({"plot_size": size} for size in (0, -1, 61, 12_000)),
        *({"year": year} for year in ("1990", "2019")),
        *({"number_of_bathroom": bathrooms} for bathrooms in (1.25, 1.75)),
    ]
    houses = train + [
        house(7000 + n, **override) for n, override in enumerate(overrides)
    ]
    ranked_df = rank_anomalous_houses(
        create_df(spark, HOUSES_SCHEMA, houses), spark.range(7000)
    )
    scores = [score for _, score in values(ranked_df, "id", "anomaly_score")]
    (
        zero_plot,
        negative_plot,
        just_above_max,
        far_above_max,
        year_1990,
        year_2019,
        rare,
        rarer,
    ) = scores
    assert negative_plot > zero_plot + 5 and far_above_max > just_above_max + 10
    assert year_1990 == pytest.approx(year_2019, abs=1) and rarer > rare + 2
