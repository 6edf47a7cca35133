"""Jobs over typed records: students, people and cities, products, fine-dust readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.sources.tables import bind_schema


def publish(df: DataFrame, schema: T.StructType, view: str) -> DataFrame:
    """Bind ``df`` to ``schema`` and register it as temporary view ``view``."""
    typed = bind_schema(df, schema)
    typed.createOrReplaceTempView(view)
    return typed.sparkSession.table(view)


def sql_equals_filter(spark: SparkSession, view: str, column: str, value) -> DataFrame:
    """``SELECT * FROM view WHERE column = :value`` with the value bound as a parameter."""
    return spark.sql(f"SELECT * FROM `{view}` WHERE `{column}` = :value", args={"value": value})


def gpa_by_age(students: DataFrame) -> DataFrame:
    """Per age (null age is one group): record count, non-null gpa count and mean gpa."""
    return students.groupBy("age").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count("gpa").alias("n_gpa"),
        F.avg("gpa").alias("gpa_mean"),
    )


def people_with_city(people: DataFrame, cities: DataFrame) -> DataFrame:
    """People whose city id names a city, with that city's name."""
    p = people.select(F.col("id").alias("person_id"), F.col("name").alias("person_name"), "city_id")
    c = cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return p.join(c, "city_id", "inner").select("person_id", "person_name", "city_id", "city_name")


def people_without_city(people: DataFrame, cities: DataFrame) -> DataFrame:
    """People whose city id is null or names no city (anti join keeps null ids)."""
    p = people.select(F.col("id").alias("person_id"), F.col("name").alias("person_name"), "city_id")
    c = cities.select(F.col("id").alias("city_id"))
    return p.join(c, "city_id", "left_anti").select("person_id", "person_name", "city_id")


def city_population(people: DataFrame, cities: DataFrame) -> DataFrame:
    """People per city id, zero for empty cities.

    People are counted per city id first (partial aggregation absorbs a hot
    city), so the join only sees one row per city.
    """
    counts = people.where(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_people"))
    c = cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return (c.join(counts, "city_id", "left")
            .select("city_id", "city_name", F.coalesce("n_people", F.lit(0)).cast("bigint").alias("n_people")))


def top_prices_per_category(products: DataFrame, k: int = 3) -> DataFrame:
    """Products whose price is among the k highest distinct prices of their category.

    Ranks are computed on distinct (category, price) pairs, so a huge category
    is reduced to its distinct prices before any per-category sort; the rows
    are then matched back with a join on (category, price).
    """
    priced = products.where(F.col("price").isNotNull())
    levels = priced.select("category", "price").distinct()
    w = Window.partitionBy("category").orderBy(F.col("price").desc())
    ranked = (levels.withColumn("price_rank", F.dense_rank().over(w).cast("int"))
              .where(F.col("price_rank") <= k)
              .select(F.col("category").alias("r_category"), F.col("price").alias("r_price"), "price_rank"))
    cond = F.col("category").eqNullSafe(F.col("r_category")) & (F.col("price") == F.col("r_price"))
    return priced.join(ranked, cond, "inner").select("name", "category", "price", "price_rank")


def pm_monthly(readings: DataFrame) -> DataFrame:
    """Per (year, month): non-null reading count, mean and maximum."""
    return readings.groupBy("year", "month").agg(
        F.count("pm").alias("n_readings"), F.avg("pm").alias("pm_mean"), F.max("pm").alias("pm_max"))


def pm_by_season(readings: DataFrame) -> DataFrame:
    """Per season: non-null reading count and mean."""
    return readings.groupBy("season").agg(F.count("pm").alias("n_readings"), F.avg("pm").alias("pm_mean"))


def hourly_series(readings: DataFrame) -> DataFrame:
    """Mean reading of every hour from the first to the last one: ``hour_start``, ``n_readings``, ``pm``.

    Hours without readings lie on the straight line between their neighbours.  Readings are averaged
    per hour first, so the one ordered pass sees a row per hour, however many stations report.
    """
    hour = F.unix_seconds(F.try_make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0), F.lit("UTC"))) / 3600
    usable = (F.col("pm") >= 0) & (F.col("pm") < float("inf")) & F.col("hour").between(0, 23)
    known = (readings.where(usable).select(hour.cast("bigint").alias("at"), "pm").where(F.col("at").isNotNull())
             .groupBy("at").agg(F.count("*").alias("n"), F.avg("pm").alias("mean")))
    following = F.lead(F.struct("at", "mean")).over(Window.orderBy("at"))
    steps = known.withColumn("next", following).withColumn("last", F.coalesce(F.col("next.at") - 1, "at"))
    hours = steps.select("*", F.explode(F.sequence("at", "last")).alias("h"))
    slope = (F.col("next.mean") - F.col("mean")) / (F.col("next.at") - F.col("at"))
    here = F.col("h") == F.col("at")
    return hours.select(F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
                        F.when(here, F.col("n")).otherwise(0).alias("n_readings"),
                        F.when(here, F.col("mean")).otherwise(F.col("mean") + slope * (F.col("h") - F.col("at"))).alias("pm"))
