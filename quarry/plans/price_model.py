"""A price predictor for cleaned car listings.

Trained with Spark ML on the cleaned rows of the car exploration: a linear model
of log price on one-hot make, transmission and drive mode plus year, horsepower,
cylinders and fuel economy. Fitting takes one distributed pass (the normal
equations' Gram matrix is small: one entry per pair of features), and predicting
is a projection, so both scale with the number of rows.

Rows whose ``line_no`` is a multiple of 5 are held out; the model never sees
their prices, and the held-out quality figures are reported after scoring.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.cars import CARS, explore_cars
from quarry.sources.tables import read_table, write_version

log = logging.getLogger(__name__)

CATEGORIES = ["make", "transmission", "drive_mode"]
NUMBERS = ["year", "hp", "cylinders", "mpg_h", "mpg_c"]
HOLD_OUT_EVERY = 5


def is_held_out(order: str = "line_no"):
    """True for the rows set aside for scoring."""
    return F.col(order) % F.lit(HOLD_OUT_EVERY) == 0


def price_pipeline() -> Pipeline:
    """Index the categories (one pass for all three), one-hot encode, assemble features, fit log price."""
    indexer = StringIndexer(
        inputCols=CATEGORIES, outputCols=[f"{c}_index" for c in CATEGORIES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORIES], outputCols=[f"{c}_vector" for c in CATEGORIES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vector" for c in CATEGORIES] + NUMBERS, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="log_price", solver="normal", regParam=1e-6)
    return Pipeline(stages=[indexer, encoder, assembler, regression])


def fit_price_model(training: DataFrame) -> PipelineModel:
    """Fit on training rows only; their ``price`` is the label."""
    return price_pipeline().fit(training.withColumn("log_price", F.log(F.col("price").cast("double"))))


def predict_prices(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``line_no`` and ``predicted_price`` (always positive) for each row; prices are not read."""
    features = rows.drop("price")
    return model.transform(features).select("line_no", F.exp("prediction").alias("predicted_price"))


@dataclass
class PriceModelRun:
    predictions: DataFrame
    quality: DataFrame


def held_out_quality(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: held-out rows, coefficient of determination, and median absolute relative error."""
    scored = predictions.join(actual.select("line_no", "price"), "line_no")
    error = F.col("predicted_price") - F.col("price")
    moments = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(error * error).alias("sse"),
        (F.var_pop("price") * F.count(F.lit(1))).alias("sst"),
        F.percentile_approx(F.abs(error) / F.col("price"), 0.5, 10000).alias("median_relative_error"),
    )
    return moments.select(
        "rows",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r_squared"),
        "median_relative_error",
    )


def run_price_model(cleaned: DataFrame) -> PriceModelRun:
    """Split by ``line_no``, fit on the training rows, score the held-out rows."""
    stored = write_version(cleaned, "car_models_model_input")
    training = stored.filter(~is_held_out())
    held_out = stored.filter(is_held_out())
    model = fit_price_model(training)
    predictions = predict_prices(model, held_out)
    quality = held_out_quality(predictions, held_out)
    return PriceModelRun(predictions, quality)


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted prices of the held-out cleaned listings.

    The held-out quality figures are stored as a one-row table version beside
    the model's input and logged.
    """
    run = run_price_model(explore_cars(read_table(spark, folder, CARS)).cleaned)
    figures = write_version(run.quality, "car_price_model_quality").first()
    log.info(
        "price model on %s held-out rows: r_squared %s, median relative error %s",
        figures["rows"],
        figures["r_squared"],
        figures["median_relative_error"],
    )
    return run.predictions
