"""Forecasts of trip durations from place and time of the pickup and the place of the drop-off.

The model is linear in the logarithm of the duration, so a forecast is always positive, and trips whose
meter was left running weigh little.  It knows the distance, the hour, the weekday, and the coarse map
squares of both ends, which tell slow crossings from fast roads.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.parsing import decimal_double, utc_datetime_millis

KM_PER_DEGREE = 111.2
#: Longer distances come from faulty coordinates; they tell nothing about the duration.
LONGEST_KM = 200.0
SQUARES_PER_DEGREE = 20
COORDINATES = {"x1": "pickup_longitude", "y1": "pickup_latitude", "x2": "dropoff_longitude", "y2": "dropoff_latitude"}


def timed_trips(raw: DataFrame) -> DataFrame:
    """``trip_id``, ``pickup_ts``, ``actual_ms`` and coordinates of trips with a pickup time and two places.

    ``actual_ms`` is null where the drop-off time is unreadable.
    """
    start = utc_datetime_millis("pickup_datetime")
    typed = raw.select("trip_id", start.alias("pickup_ts"), (utc_datetime_millis("dropoff_datetime") - start).alias("actual_ms"),
                       *[decimal_double(field).alias(name) for name, field in COORDINATES.items()])
    finite = [F.abs(name) < float("inf") for name in COORDINATES]
    return typed.where(F.col("pickup_ts").isNotNull() & finite[0] & finite[1] & finite[2] & finite[3])


def with_features(trips: DataFrame) -> DataFrame:
    width = F.cos(F.radians((F.col("y1") + F.col("y2")) / 2))
    km = KM_PER_DEGREE * F.sqrt(F.pow((F.col("x2") - F.col("x1")) * width, 2) + F.pow(F.col("y2") - F.col("y1"), 2))
    known = km <= LONGEST_KM

    def square(x: str, y: str) -> Column:
        return F.when(known, F.concat_ws(",", *[F.floor(F.col(v) * SQUARES_PER_DEGREE) for v in (x, y)])).otherwise("far")

    return trips.select(
        "*", F.when(known, F.log(km + 0.3)).otherwise(0.0).alias("log_km"),
        F.when(known, F.sqrt(km)).otherwise(0.0).alias("root_km"),
        F.pmod(F.floor(F.col("pickup_ts") / 3_600_000), F.lit(24)).cast("string").alias("hour"),
        F.pmod(F.floor(F.col("pickup_ts") / 86_400_000) + 4, F.lit(7)).cast("string").alias("weekday"),
        square("x1", "y1").alias("from_square"), square("x2", "y2").alias("to_square"))


def learn_durations(trips: DataFrame) -> PipelineModel | None:
    """Fit the model to trips that end after they begin; None if there are none."""
    rows = with_features(trips.where("actual_ms > 0")).withColumn("label", F.log("actual_ms"))
    if rows.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=["log_km", "root_km", "hour", "weekday", "from_square", "to_square"], outputCol="features",
                           numFeatures=1 << 14)
    return Pipeline(stages=[hasher, LinearRegression(loss="squaredError", regParam=0.001, maxIter=50)]).fit(rows)


def forecast_durations(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """``trip_id``, ``actual_ms``, ``predicted_ms``; no prediction without a model."""
    if model is None:
        return trips.select("trip_id", "actual_ms", F.lit(None).cast("double").alias("predicted_ms"))
    # No trip takes less than a millisecond or more than a year, whatever its coordinates say.
    return model.transform(with_features(trips)).select(
        "trip_id", "actual_ms", F.exp(F.greatest(F.lit(0.0), F.least(F.lit(24.0), "prediction"))).alias("predicted_ms"))
