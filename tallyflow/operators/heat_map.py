"""Hot spots of taxi demand: cells of a city and a day, scored with their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First and last cell of each axis: hundredths of a degree, and days since 1970 (the year 2013).
AXES = {"west": (-7410, -7371), "south": (4050, 4091), "day": (15706, 16070)}
DAY_MS = 86_400_000


def pickup_cells(clean: DataFrame) -> DataFrame:
    """``n_pickups`` of every cell with pickups; other pickups are left out."""
    cells = {"day": F.floor(F.col("pickup_ts") / DAY_MS).cast("int")}
    for axis, column in (("west", "pickup_lon"), ("south", "pickup_lat")):
        low, high = AXES[axis]
        inside = (F.col(column) >= low / 100) & (F.col(column) < (high + 1) / 100)
        # As a decimal number, so that a point on a border falls into the cell it opens.
        cells[axis] = F.floor(F.when(inside, F.col(column)).cast("decimal(20,15)") * 100).cast("int")
    placed = clean.select(*(cell.alias(axis) for axis, cell in cells.items()))
    return (placed.where(F.col("day").between(*AXES["day"]) & F.col("west").isNotNull() & F.col("south").isNotNull())
            .groupBy("day", "west", "south").agg(F.count("*").alias("n_pickups")))


def hot_spots(clean: DataFrame) -> DataFrame:
    """Getis-Ord score of every cell with pickups, over itself and all cells that touch it."""
    cells = pickup_cells(clean)
    n = 1
    for low, high in AXES.values():
        n *= high - low + 1
    totals = cells.agg((F.sum("n_pickups") / n).alias("mean"), (F.sum(F.col("n_pickups") * F.col("n_pickups")) / n).alias("squares"))
    near = cells.withColumn("own", F.lit(True))
    for axis in AXES:
        step = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
        near = (near.withColumn("step", step).withColumn(axis, F.col(axis) + F.col("step"))
                .withColumn("own", F.col("own") & (F.col("step") == 0)).drop("step"))
    around = near.groupBy(*AXES).agg(F.sum("n_pickups").alias("s"), F.max(F.when(F.col("own"), F.col("n_pickups"))).alias("n_pickups"))
    m = F.lit(1)
    for axis, (low, high) in AXES.items():
        m = m * (F.lit(3) - (F.col(axis) == low).cast("int") - (F.col(axis) == high).cast("int"))
    spread = F.sqrt(F.col("squares") - F.col("mean") * F.col("mean"))
    # One row of totals is joined to the cells.
    return around.where("n_pickups is not null").join(F.broadcast(totals)).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"), "west", "south", "n_pickups",
        ((F.col("s") - m * F.col("mean")) / (spread * F.sqrt((n * m - m * m) / F.lit(n - 1)))).alias("score"))
