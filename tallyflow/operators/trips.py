"""Taxi-trip cleansing and trip statistics.

Cleansing is one projection: every typed column and the reject reason are
computed together, so clean rows and quarantined rows come from the same scan
and always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.parsing import decimal_double, utc_datetime_millis, whole_long
from tallyflow.sources.schemas import RAW_TRIP_COLUMNS, ZONED_TRIP_COLUMNS

TRIP_COLUMNS = ["license", "pickup_ts", "dropoff_ts", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"]

# Raw field -> typed column, in the order fields are checked for the reject reason.
_TRIP_FIELDS = [
    ("hack_license", "license"),
    ("pickup_datetime", "pickup_ts"),
    ("dropoff_datetime", "dropoff_ts"),
    ("pickup_longitude", "pickup_lon"),
    ("pickup_latitude", "pickup_lat"),
    ("dropoff_longitude", "dropoff_lon"),
    ("dropoff_latitude", "dropoff_lat"),
]


def _typed(raw_field: str) -> Column:
    if raw_field == "hack_license":
        return F.col(raw_field)
    if raw_field.endswith("_datetime"):
        return utc_datetime_millis(raw_field)
    return decimal_double(raw_field)


def _first_failure(fields: list[tuple[str, str]]) -> Column:
    expr = None
    for raw_field, typed in fields:
        cond = F.col(typed).isNull()
        expr = F.when(cond, F.lit(raw_field)) if expr is None else expr.when(cond, F.lit(raw_field))
    return expr


def typed_trips(raw: DataFrame) -> DataFrame:
    """Raw columns plus the seven typed trip columns and ``reason`` (null when clean)."""
    typed = raw.select(*RAW_TRIP_COLUMNS, *[_typed(f).alias(t) for f, t in _TRIP_FIELDS])
    return typed.withColumn("reason", _first_failure(_TRIP_FIELDS))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Rows that pass cleansing, typed: license, times in epoch ms, coordinates as doubles."""
    return typed_trips(raw).where(F.col("reason").isNull()).select(*TRIP_COLUMNS)


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Rows that fail cleansing: the raw columns plus the first failing field as ``reason``."""
    return typed_trips(raw).where(F.col("reason").isNotNull()).select(*RAW_TRIP_COLUMNS, "reason")


def distinct_trips(clean: DataFrame) -> DataFrame:
    """Clean trips without exact duplicates (NaN equals NaN, null equals null)."""
    return clean.dropDuplicates(TRIP_COLUMNS)


def license_stats(clean: DataFrame) -> DataFrame:
    """Per licence: trips, total duration and first and last pickup."""
    return clean.groupBy("license").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(F.col("dropoff_ts") - F.col("pickup_ts")).cast("bigint").alias("total_duration_ms"),
        F.min("pickup_ts").alias("first_pickup_ts"),
        F.max("pickup_ts").alias("last_pickup_ts"),
    )


def license_counts(clean: DataFrame) -> DataFrame:
    """Clean trips per licence: license, n_trips."""
    return clean.groupBy("license").agg(F.count(F.lit(1)).alias("n_trips"))


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Clean trips per UTC pickup hour: hour_start, n_trips."""
    hour_ms = 3_600_000
    start = F.timestamp_millis(F.col("pickup_ts") - F.pmod(F.col("pickup_ts"), F.lit(hour_ms)))
    return clean.groupBy(start.alias("hour_start")).agg(F.count(F.lit(1)).alias("n_trips"))


def durations_seconds(clean: DataFrame) -> DataFrame:
    """Trip duration in seconds for every clean trip: ``duration_s``."""
    return clean.select(((F.col("dropoff_ts") - F.col("pickup_ts")) / F.lit(1000.0)).alias("duration_s"))


def gaps_between_fares(clean: DataFrame, block_ms: int = 3_600_000) -> DataFrame:
    """For each distinct trip of a non-empty licence, pickup minus the previous drop-off.

    A licence can hold a large share of all trips, so its trips are split
    into pickup-time blocks: the previous drop-off is looked up inside the
    block, and the first trip of a block takes the last drop-off of the
    licence's previous non-empty block from a small per-block table.  Both
    windows work on bounded partitions and the trip rows are shuffled once.
    """
    block = F.floor(F.col("pickup_ts") / F.lit(block_ms)).cast("bigint")
    trips = (clean.where(F.col("license") != F.lit(""))
             .select("license", "pickup_ts", "dropoff_ts")
             .withColumn("_blk", block)
             .repartition("license", "_blk")
             .dropDuplicates(["license", "_blk", "pickup_ts", "dropoff_ts"]))
    in_block = Window.partitionBy("license", "_blk").orderBy("pickup_ts", "dropoff_ts")
    within = trips.withColumn("_prev", F.lag("dropoff_ts").over(in_block))
    last = trips.groupBy("license", "_blk").agg(
        F.max_by("dropoff_ts", F.struct("pickup_ts", "dropoff_ts")).alias("_last"))
    carry = last.select("license", "_blk",
                        F.lag("_last").over(Window.partitionBy("license").orderBy("_blk")).alias("_carry"))
    return within.join(carry, ["license", "_blk"], "inner").select(
        "license", "pickup_ts", "dropoff_ts",
        (F.col("pickup_ts") - F.coalesce("_prev", "_carry")).alias("gap_ms"))


def fare_waits(clean: DataFrame, longest_ms: int = 4 * 3_600_000) -> DataFrame:
    """Time from each drop-off to the driver's next pickup: ``dropoff_lon``, ``dropoff_lat``, ``wait_ms``.

    The next pickup is the first one later than the drop-off; waits longer than ``longest_ms`` are
    breaks and left out.  Trips without a licence and those that end before they begin are ignored,
    and repeated trips count once.  A licence's trips are split into blocks of the longest wait: the
    next pickup lies in the drop-off's block or is the first of the block after it.
    """
    trips = (clean.where((F.col("license") != "") & (F.col("dropoff_ts") >= F.col("pickup_ts")))
             .select("license", "pickup_ts", "dropoff_ts", "dropoff_lon", "dropoff_lat").distinct())

    def block(time: str) -> Column:
        return F.floor(F.col(time) / longest_ms).cast("bigint").alias("block")

    pickups = trips.select("license", block("pickup_ts"), F.col("pickup_ts").alias("at")).distinct()
    events = (trips.select("license", block("dropoff_ts"), F.col("dropoff_ts").alias("at"), "dropoff_lon", "dropoff_lat",
                           F.lit(None).cast("bigint").alias("pickup"))
              .unionByName(pickups.withColumn("pickup", F.col("at")), allowMissingColumns=True))
    later = Window.partitionBy("license", "block").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    first = pickups.groupBy("license", (F.col("block") - 1).alias("block")).agg(F.min("at").alias("first"))
    return (events.withColumn("next", F.min("pickup").over(later)).where(F.col("pickup").isNull())
            .join(first, ["license", "block"], "left")
            .select("dropoff_lon", "dropoff_lat", (F.coalesce("next", "first") - F.col("at")).alias("wait_ms"))
            .where(F.col("wait_ms") <= longest_ms))


# Already-zoned trip records (text) -------------------------------------------------

# Zoned-trip fields in the order they are checked; the two times must be whole numbers.
_ZONED_FIELDS = ["license", "pickUpBorough", "dropBorough", "pickUpTs", "dropOffTs"]
_ZONED_TIMES = {"pickUpTs", "dropOffTs"}


def typed_zoned_trips(raw: DataFrame) -> DataFrame:
    """Zoned trip text columns plus typed values and ``reason`` (null when valid)."""
    typed = raw.select(*ZONED_TRIP_COLUMNS, *[
        (whole_long(n) if n in _ZONED_TIMES else F.col(n)).alias(f"_t_{n}") for n in _ZONED_FIELDS])
    reason = None
    for n in _ZONED_FIELDS:
        cond = F.col(f"_t_{n}").isNull()
        reason = F.when(cond, F.lit(n)) if reason is None else reason.when(cond, F.lit(n))
    return typed.withColumn("reason", reason)


def valid_zoned_trips(raw: DataFrame) -> DataFrame:
    """Valid zoned trips: license, pickup_borough, drop_borough, pickup_ts, dropoff_ts."""
    return typed_zoned_trips(raw).where(F.col("reason").isNull()).select(
        F.col("license"), F.col("pickUpBorough").alias("pickup_borough"),
        F.col("dropBorough").alias("drop_borough"), F.col("_t_pickUpTs").alias("pickup_ts"),
        F.col("_t_dropOffTs").alias("dropoff_ts"))


def rejected_zoned_trips(raw: DataFrame) -> DataFrame:
    """Invalid zoned trips: the five text columns and the first failing field."""
    return typed_zoned_trips(raw).where(F.col("reason").isNotNull()).select(*ZONED_TRIP_COLUMNS, "reason")


def borough_durations(valid: DataFrame) -> DataFrame:
    """Per pickup borough: trips and mean duration in ms (as double, so no overflow)."""
    d = F.col("dropoff_ts").cast("double") - F.col("pickup_ts").cast("double")
    return valid.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg(d).alias("mean_duration_ms"))


def license_borough_cost(valid: DataFrame) -> DataFrame:
    """Time cost per licence and pickup borough.

    ``cost_time_ms`` is the total time the licence spent on trips that
    started in the borough (sum of drop-off minus pickup), with the number of
    those trips and the mean per trip.
    """
    d = F.try_subtract(F.col("dropoff_ts"), F.col("pickup_ts"))
    return valid.groupBy("license", F.col("pickup_borough").alias("borough")).agg(
        F.try_sum(d).alias("cost_time_ms"),
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(d.cast("double")).alias("mean_cost_time_ms"),
    )
