"""Predict whether houses are single units, so missing flags can be imputed and the rows kept."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp

from deedflow.models.linear import (
    Predictions,
    fit_weighted,
    linear_predictor,
    evaluate_predictions,
)
from deedflow.register import limits
from deedflow.register.houses import with_loaded_flag
from deedflow.sources.folder import read_tables
from deedflow.sources.scratch import stage

log = logging.getLogger(__name__)

FEATURES = ("area", "plot_size", "is_plot_owned")


def predict_single_units(houses: DataFrame, target: DataFrame) -> Predictions:
    """Predict each house's ``probability`` of being a single unit using logistic regression.

    Only houses on floors that allow single units, and with features in range, are eligible.
    Loaded houses with a known flag form the training set; all other eligible houses are scored.
    """
    eligible = houses.filter(
        col("floor").isin(*limits.GROUND_FLOORS)
        & col("area").between(*limits.AREA_RANGE)
        & col("plot_size").between(*limits.PLOT_SIZE_RANGE)
        & col("is_plot_owned").isNotNull()
    ).select("id", "is_single_unit", *FEATURES)
    flagged = stage(with_loaded_flag(eligible, target), "single-unit-features")
    label = col("is_single_unit").cast("double")
    is_training_row = col("is_loaded") & label.isNotNull()
    # The feature ranges allow only about 34,000 distinct examples, so training iterations are cheap.
    grouped = flagged.filter(is_training_row).groupBy(*FEATURES, label.alias("label"))
    examples = grouped.agg(count("*").alias("weight"))
    regression = LogisticRegression(weightCol="weight", family="binomial")
    model = fit_weighted(regression, examples, FEATURES)
    probability = 1 / (1 + exp(-linear_predictor(model, FEATURES)))
    scored = flagged.filter(~is_training_row).withColumn("probability", probability)
    error = col("probability") - label
    predictions = evaluate_predictions(
        scored, error, "id", "is_single_unit", "probability"
    )
    log.info("mean squared error on known flags: %s", predictions.mean_squared_error)
    return predictions


def fill_single_unit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate whether each house is a single unit, so rows with a missing flag can be kept.

    Logs the mean squared error over the returned houses whose flag is known.
    """
    return predict_single_units(
        *read_tables(spark, folder, "houses", "loaded_houses")
    ).rows
