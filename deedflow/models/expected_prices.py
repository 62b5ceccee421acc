"""A price regression trained on loaded houses, used to check the prices of pending houses."""

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from deedflow.functions.gaps import all_of
from deedflow.models.linear import (
    Predictions,
    fit_weighted,
    linear_predictor,
    evaluate_predictions,
)
from deedflow.register.houses import (
    parse_building_year,
    house_rules,
    is_complete_house,
    with_loaded_flag,
)
from deedflow.sources import files
from deedflow.sources.folder import read_tables
from deedflow.sources.scratch import new_scratch_path, stage

log = logging.getLogger(__name__)

FEATURES = (
    "area",
    "floor",
    "parking_lot_owned",
    "year",
    "is_plot_owned",
    "is_single_unit",
)

# Too small to affect the fit, but keeps the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-6


def filter_usable_houses(houses: DataFrame) -> DataFrame:
    """Return complete houses with in-range numeric features. ``is_plausible`` flags prices that
    pass validation; invalid prices are excluded from both training and evaluation.
    """
    rules = house_rules()
    in_range = all_of(
        rules[name].holds for name in ("area", "floor", "parking_lot_owned", "year")
    )
    return (
        houses.filter(is_complete_house() & in_range)
        .withColumn("year", parse_building_year())
        .select(
            "id",
            "house_price",
            *FEATURES,
            rules["house_price"].holds.alias("is_plausible")
        )
    )


def train_price_model(usable_houses: DataFrame) -> LinearRegressionModel | None:
    """Fit least squares to the plausible prices from ``filter_usable_houses``.

    Returns None if there are none. Houses with identical features are aggregated into one weighted
    row, which gives the same coefficients.
    """
    grouped = usable_houses.filter("is_plausible").groupBy(*FEATURES)
    train_df = grouped.agg(
        avg("house_price").alias("label"), count("*").alias("weight")
    )
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=_RIDGE_PENALTY
    )
    return fit_weighted(regression, train_df, FEATURES)


def predict_prices(
    usable_houses: DataFrame, model: LinearRegressionModel | None
) -> Predictions:
    """Predict ``expected_price`` for each usable house and evaluate against plausible prices."""
    predicted_df = usable_houses.withColumn(
        "expected_price", linear_predictor(model, FEATURES)
    )
    residual = when(col("is_plausible"), col("expected_price") - col("house_price"))
    return evaluate_predictions(
        predicted_df, residual, "id", "house_price", "expected_price"
    )


def price_pending_houses(
    houses: DataFrame, target: DataFrame, model_path: str
) -> Predictions:
    """Predict prices for houses not in the target, using the model saved at ``model_path``.

    If no model exists there, first train one on the houses already in the target and save it.
    """
    features_df = with_loaded_flag(filter_usable_houses(houses), target)
    if files.exists(houses.sparkSession, model_path):
        model = LinearRegressionModel.load(model_path)
    else:
        features_df = stage(features_df, "price-features")
        model = train_price_model(features_df.filter("is_loaded"))
        if model is not None:
            model.save(model_path)
    predictions = predict_prices(features_df.filter(~col("is_loaded")), model)
    log.info(
        "root mean squared error of expected prices: %s",
        predictions.root_mean_squared_error,
    )
    return predictions


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an expected price for each pending house, to compare with its reported price.

    Trains a new model on the loaded houses, saves it, and logs its RMSE on the pending houses.
    """
    houses, target = read_tables(spark, data_dir, "houses", "loaded_houses")
    return price_pending_houses(
        houses, target, new_scratch_path(spark, "price-model")
    ).rows
