"""Shared helpers for linear models: weighted fitting, scoring and evaluation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from deedflow.sources.scratch import stage_with_metrics


@dataclass(frozen=True)
class Predictions:
    """Predictions and their MSE over the labeled rows. The MSE is None if no row has a label."""

    rows: DataFrame
    mean_squared_error: float | None

    @property
    def root_mean_squared_error(self) -> float | None:
        return (
            None
            if self.mean_squared_error is None
            else math.sqrt(self.mean_squared_error)
        )


def fit_weighted(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Model | None:
    """Fit on the feature, ``label`` and ``weight`` columns. Return None if there are no rows."""
    staged_df, metrics = stage_with_metrics(train_df, "examples", examples=count("*"))
    if not metrics["examples"]:
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return estimator.fit(assembler.transform(staged_df))


def linear_predictor(model: Model | None, feature_cols: Sequence[str]) -> Column:
    """Return the linear predictor as a column expression (no vectors), or null without a model."""
    if model is None:
        return lit(None).cast("double")
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (col(name).cast("double") * weight for name, weight in weights), model.intercept
    )


def evaluate_predictions(df: DataFrame, residual: Column, *columns: str) -> Predictions:
    """Select ``columns`` and compute the MSE over the rows where ``residual`` is not null."""
    staged_df, metrics = stage_with_metrics(
        df.select(*columns, residual.alias("miss")),
        "predictions",
        known=count("miss"),
        squares=F.sum(col("miss") * col("miss")),
    )
    mse = metrics["squares"] / metrics["known"] if metrics["known"] else None
    return Predictions(staged_df.drop("miss"), mse)
