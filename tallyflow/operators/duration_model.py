"""Trip-duration regression from pickup time and zones, trained with Spark ML.

Features are the pickup hour of day and day of week, the pickup and drop-off
zones and the (pickup, drop-off) zone pair, all categorical and hashed into a
fixed-width sparse vector (no vocabulary pass, bounded width); the label is
the trip duration in seconds.
Training and evaluation are distributed Spark ML stages over the zoned clean
trips.  Trips with a non-positive duration or one longer than a day are
recording errors rather than trips and are not used for learning.  They stay among
the held-out trips, so the reported errors cover every kind of trip.
"""

from __future__ import annotations

from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import new_run_dir
from tallyflow.sinks.tables import write_table

MAX_DURATION_S = 86_400.0
CATEGORICAL = ["pickup_hour", "pickup_dow", "pickup_zone_id", "dropoff_zone_id", "zone_pair"]
HASH_WIDTH = 1 << 18


def feature_rows(zoned_trips: DataFrame) -> DataFrame:
    """Feature columns and label ``duration_s`` of all trips."""
    duration = (F.col("dropoff_ts") - F.col("pickup_ts")) / F.lit(1000.0)
    return zoned_trips.select(
        # From epoch seconds, so that the session time zone plays no part; 1970-01-01 was a Thursday.
        F.pmod(F.floor(F.col("pickup_ts") / 3_600_000), F.lit(24)).cast("int").alias("pickup_hour"),
        F.pmod(F.floor(F.col("pickup_ts") / 86_400_000) + 4, F.lit(7)).cast("int").alias("pickup_dow"),
        "pickup_zone_id", "dropoff_zone_id",
        F.concat_ws(">", F.col("pickup_zone_id").cast("string"), F.col("dropoff_zone_id").cast("string"))
        .alias("zone_pair"),
        duration.alias("duration_s"))


def plausible(rows: DataFrame) -> DataFrame:
    """Rows whose duration can be learnt from."""
    return rows.where((F.col("duration_s") > 0) & (F.col("duration_s") <= MAX_DURATION_S))


# Ridge penalties tried; the one with the lowest validation error is kept.
REG_PARAMS = [0.0001, 0.001, 0.01, 0.1, 1.0]
TRAIN_RATIO = 0.8
PARALLEL_FITS = 4


def grouped(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` summed up for each combination of features, with a ``weight``.

    Features are categories, so many trips share theirs.  The trips of a combination are replaced
    by two with half their weight each, one standard deviation below and above the mean duration.
    Squared errors of any model, mean and variance of the durations all stay what they are.
    """
    of_label = F.struct(F.count("*").alias("n"), F.avg("duration_s").alias("mean"), F.stddev_pop("duration_s").alias("spread"))
    label = F.col("label")
    ends = F.when(label["spread"] > 0, F.array(label["mean"] - label["spread"], label["mean"] + label["spread"])).otherwise(
        F.array(label["mean"]))
    return (rows.groupBy(*CATEGORICAL, *columns).agg(of_label.alias("label"))
            .select(*CATEGORICAL, *columns, (label["n"] / F.size(ends)).alias("weight"), F.explode(ends).alias("duration_s")))


def predictions(rows: DataFrame, hasher: FeatureHasher, models: list[LinearRegressionModel]) -> DataFrame:
    """``rows`` with columns ``prediction0``, ``prediction1`` and so on, one for each model.

    A prediction is the intercept plus one effect for each category.  A fitted model keeps tens of
    thousands of coefficients and walks through all of them for every row it is given, so it is
    asked once for each category, not for each trip.
    """
    run = new_run_dir(rows.sparkSession, "duration_effects")
    names = [f"prediction{k}" for k in range(len(models))]
    types = {column: rows.schema[column].dataType for column in CATEGORICAL}
    effects = []
    for column in CATEGORICAL:
        alone = hasher.transform(rows.where(F.col(column).isNotNull()).select(column).distinct().select(*[
            F.col(c) if c == column else F.lit(None).cast(types[c]).alias(c) for c in CATEGORICAL]))
        for name, model in zip(names, models):
            alone = model.transform(alone, {model.predictionCol: name})
        own = [(F.col(name) - model.intercept).alias(f"{name}_{column}") for name, model in zip(names, models)]
        # Stored, so that their size is known and small tables are broadcast.
        effects.append(write_table(alone.select(column, *own), f"{run}/{column}"))
    joined = rows
    for column, table in zip(CATEGORICAL, effects):
        joined = joined.join(table, column, "left")
    return joined.select(*rows.columns, *[
        sum((F.coalesce(f"{name}_{column}", F.lit(0.0)) for column in CATEGORICAL), F.lit(model.intercept)).alias(name)
        for name, model in zip(names, models)])


def fit(rows: DataFrame, reg_params: list[float] | None = None, seed: int = 42) -> PipelineModel:
    """Fit the model to the plausible ``rows``, choosing the ridge penalty on a validation split."""
    tried = reg_params or REG_PARAMS
    hasher = FeatureHasher(inputCols=CATEGORICAL, categoricalCols=CATEGORICAL, outputCol="features",
                           numFeatures=HASH_WIDTH)
    regression = LinearRegression(featuresCol="features", labelCol="duration_s", weightCol="weight",
                                  elasticNetParam=0.0, standardization=False, maxIter=100)

    def fitted(data: DataFrame, reg_param: float) -> LinearRegressionModel:
        return regression.copy({regression.regParam: reg_param}).fit(data)

    # Trips are split before they are summed up.  The features are hashed once for all penalties.
    parts = grouped(plausible(rows).withColumn("validation", F.rand(seed) >= TRAIN_RATIO), "validation")
    # Every partition sends a gradient as wide as the features in each step: one for each core is enough.
    data = hasher.transform(parts.coalesce(rows.sparkSession.sparkContext.defaultParallelism)).persist()
    try:
        train, validation = data.where("not validation"), data.where("validation").drop("features")
        with ThreadPool(PARALLEL_FITS) as pool:
            models = pool.map(inheritable_thread_target(rows.sparkSession)(partial(fitted, train)), tried)
        errors = predictions(validation, hasher, models).agg(*[
            F.sum(F.col("weight") * (F.col("duration_s") - F.col(f"prediction{k}")) ** 2) for k in range(len(tried))]).first()
        best = min(range(len(tried)), key=lambda k: errors[k] or 0.0)
        return PipelineModel([hasher, fitted(data, tried[best])])
    finally:
        data.unpersist()


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row of metrics over all ``test`` rows, with a predict-the-mean baseline for comparison.

    ``n_train`` counts the rows learnt from, ``n_left_out`` the others of ``train``.
    """
    learnt = (F.col("duration_s") > 0) & (F.col("duration_s") <= MAX_DURATION_S)
    n_all, n_train, mean = train.agg(F.count("*"), F.count_if(learnt), F.avg(F.when(learnt, F.col("duration_s")))).first()
    hasher, regression = model.stages
    test = test.persist()
    pred = predictions(test, hasher, [regression]).select("duration_s", F.col("prediction0").alias("prediction")).persist()
    try:
        ev = RegressionEvaluator(labelCol="duration_s", predictionCol="prediction")
        n_test, base = pred.agg(F.count("*"), F.sqrt(F.avg((F.col("duration_s") - F.lit(mean)) ** 2))).first()
        row = (n_train, n_all - n_train, n_test, ev.evaluate(pred, {ev.metricName: "rmse"}),
               ev.evaluate(pred, {ev.metricName: "mae"}), ev.evaluate(pred, {ev.metricName: "r2"}), base)
    finally:
        pred.unpersist()
        test.unpersist()
    return test.sparkSession.createDataFrame([row], "n_train long, n_left_out long, n_test long, rmse double, mae double, "
                                                    "r2 double, baseline_rmse double")
