"""Delay models trained and scored with Spark MLlib on current hub departures.

Features are known before departure: airline, destination, scheduled hour
and weekday, and the hub's hourly forecast for the scheduled hour. The delay
itself and the status label are never features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.functions.parsing import wind_mph
from hubcast.plans.flight_stats import current_flights
from hubcast.plans.hub import attach_forecast
from hubcast.plans.weather import forecast_periods
from hubcast.session import ensure_checkpoint_dir

SPLIT_DAY = dt.date(2026, 3, 23)
CATEGORIES = ["airline", "destination", "condition", "hour", "weekday"]


def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Current departures with their hub weather and model features.

    Stored once, since fitting reads it many times.
    """
    ensure_checkpoint_dir(spark)
    deps, _ = current_flights(spark, root)
    weather = attach_forecast(deps, forecast_periods(spark, root))
    keys = deps.select("uuid", "flight_date", "airline_iata", "arrival_iata")
    return (weather.join(keys, "uuid")
            .select("uuid", "flight_date", "departure_delay",
                    F.coalesce("airline_iata", F.lit("?")).alias("airline"),
                    F.coalesce("arrival_iata", F.lit("?")).alias("destination"),
                    F.coalesce(F.upper("short_forecast"), F.lit("?")).alias("condition"),
                    F.coalesce(F.hour("departure_scheduled").cast("string"),
                               F.lit("?")).alias("hour"),
                    F.coalesce(F.dayofweek("departure_scheduled").cast("string"),
                               F.lit("?")).alias("weekday"),
                    F.coalesce(F.col("temperature").cast("double"), F.lit(0.0))
                    .alias("temperature_f"),
                    F.col("temperature").isNotNull().cast("double").alias("temperature_known"),
                    F.coalesce(wind_mph("wind_speed").cast("double"), F.lit(0.0)).alias("wind_f"),
                    wind_mph("wind_speed").isNotNull().cast("double").alias("wind_known"))
            .checkpoint())


def _features() -> list:
    idx = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_i" for c in CATEGORIES],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                        outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep")
    numeric = ["temperature_f", "temperature_known", "wind_f", "wind_known"]
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + numeric,
                          outputCol="features", handleInvalid="keep")
    return [idx, ohe, asm]


def delay_risk_scores(frame: DataFrame, split_day: dt.date = SPLIT_DAY) -> DataFrame:
    """Train on flights before ``split_day``, score every later one.

    A ridge-penalised logistic regression: with the weak signal in delays a
    firm penalty keeps predicted chances near the base rate, so the scores
    stay calibrated when the later days' mix of airlines and weather shifts.
    """
    rows = (frame.where(F.col("departure_delay").isNotNull())
            .withColumn("label", (F.col("departure_delay") > 0).cast("double")))
    train = rows.where(F.col("flight_date") < F.lit(split_day))
    test = rows.where(F.col("flight_date") >= F.lit(split_day))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1,
                            elasticNetParam=0.0, maxIter=50)
    model = Pipeline(stages=_features() + [lr]).fit(train)
    scored = model.transform(test)
    return scored.select("uuid", "flight_date",
                         vector_to_array("probability")[1].alias("probability"),
                         (F.col("label") > 0).alias("delayed"))


def delay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a departure delay for departures on or after the split day."""
    return delay_risk_scores(model_frame(spark, root))


def delay_minutes_predictions(frame: DataFrame, split_day: dt.date = SPLIT_DAY) -> DataFrame:
    """Fit delay minutes on flights before ``split_day``; predict every later departure.

    Delay minutes carry little signal and heavy tails, so the model is a
    lasso whose strength is chosen on a held-out fifth of the training rows;
    with no usable signal it falls back towards the training mean.
    """
    train = frame.where((F.col("flight_date") < F.lit(split_day))
                        & F.col("departure_delay").isNotNull()).withColumn(
        "label", F.col("departure_delay").cast("double"))
    upcoming = frame.where(F.col("flight_date") >= F.lit(split_day))
    features = Pipeline(stages=_features()).fit(train)
    train_f = features.transform(train).select("features", "label").persist()
    try:
        reg = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=1.0,
                               maxIter=50)
        grid = ParamGridBuilder().addGrid(reg.regParam, [0.1, 1.0, 5.0]).build()
        tuned = TrainValidationSplit(estimator=reg, estimatorParamMaps=grid, trainRatio=0.8,
                                     seed=7, evaluator=RegressionEvaluator(metricName="rmse"))
        model = tuned.fit(train_f)
    finally:
        train_f.unpersist()
    return model.transform(features.transform(upcoming)).select(
        "uuid", "flight_date", "departure_delay",
        F.col("prediction").alias("predicted_delay_minutes"))


def delay_minutes_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted departure delay minutes for hub departures from the split day on."""
    return delay_minutes_predictions(model_frame(spark, root))
