"""Record jobs: students, people and cities, products and fine-dust readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import records, sketches
from tallyflow.sources import schemas
from tallyflow.sources.tables import read_table

STUDENT_VIEW = "students"
FILTER_AGE = 20
TOP_PRICES = 3

STUDENT_RECORDS_SQL = "SELECT name, age, gpa FROM students"

STUDENTS_AGE_FILTER_SQL = f"SELECT name, age, gpa FROM students WHERE age = {FILTER_AGE}"

STUDENT_GPA_BY_AGE_SQL = """
SELECT age, count(*)::BIGINT AS n_students, count(gpa)::BIGINT AS n_gpa, avg(gpa) AS gpa_mean
FROM students GROUP BY age
"""

PEOPLE_WITH_CITY_SQL = """
SELECT p.id AS person_id, p.name AS person_name, p.city_id, c.name AS city_name
FROM people p JOIN cities c ON p.city_id = c.id
"""

PEOPLE_WITHOUT_CITY_SQL = """
SELECT p.id AS person_id, p.name AS person_name, p.city_id
FROM people p WHERE p.city_id IS NULL OR p.city_id NOT IN (SELECT id FROM cities)
"""

CITY_POPULATION_SQL = """
SELECT c.id AS city_id, c.name AS city_name, count(p.id)::BIGINT AS n_people
FROM cities c LEFT JOIN people p ON p.city_id = c.id GROUP BY c.id, c.name
"""

PRODUCTS_TOP_PRICES_SQL = f"""
SELECT name, category, price, price_rank FROM (
  SELECT name, category, price,
         CAST(dense_rank() OVER (PARTITION BY category ORDER BY price DESC) AS INTEGER) AS price_rank
  FROM products WHERE price IS NOT NULL)
WHERE price_rank <= {TOP_PRICES}
"""

PM_MONTHLY_SQL = """
SELECT year, month, count(pm)::BIGINT AS n_readings, avg(pm) AS pm_mean, max(pm) AS pm_max
FROM pm_readings GROUP BY year, month
"""

PM_SEASON_SQL = """
SELECT season, count(pm)::BIGINT AS n_readings, avg(pm) AS pm_mean FROM pm_readings GROUP BY season
"""


PM_HOURLY_SQL = """
WITH known AS (
    SELECT try_strptime(printf('%04d-%02d-%02d %02d', year, month, day, hour), '%Y-%m-%d %H') AS t, count(*) AS n, avg(pm) AS mean
    FROM pm_readings WHERE pm >= 0 AND isfinite(pm) AND hour BETWEEN 0 AND 23 GROUP BY 1),
hours AS (SELECT unnest(range(min(t), max(t) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM known WHERE t IS NOT NULL),
placed AS (
    SELECT h, (SELECT max(t) FROM known WHERE t <= h) AS a, (SELECT min(t) FROM known WHERE t >= h) AS b FROM hours)
SELECT h AS hour_start, if(a = h, x.n, 0)::BIGINT AS n_readings,
       if(a = h, x.mean, x.mean + (y.mean - x.mean) * epoch(h - a) / nullif(epoch(b - a), 0)) AS pm
FROM placed JOIN known x ON x.t = a JOIN known y ON y.t = b
"""

def student_records_load(spark: SparkSession, folder: str) -> DataFrame:
    """Students bound to (name, age, gpa) and published as view ``students``."""
    return records.publish(read_table(spark, folder, "students"), schemas.STUDENTS, STUDENT_VIEW)


def students_age_filter(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the students view with the age bound as a parameter."""
    student_records_load(spark, folder)
    return records.sql_equals_filter(spark, STUDENT_VIEW, "age", FILTER_AGE)


def student_gpa_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Record count, gpa count and mean gpa per age."""
    return records.gpa_by_age(read_table(spark, folder, "students"))


def people_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with a known city, with its name."""
    return records.people_with_city(read_table(spark, folder, "people"), read_table(spark, folder, "cities"))


def people_without_city(spark: SparkSession, folder: str) -> DataFrame:
    """People with a missing or unknown city."""
    return records.people_without_city(read_table(spark, folder, "people"), read_table(spark, folder, "cities"))


def city_population(spark: SparkSession, folder: str) -> DataFrame:
    """People per city, including empty cities."""
    return records.city_population(read_table(spark, folder, "people"), read_table(spark, folder, "cities"))


def products_top_prices_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Products carrying the three highest distinct prices of their category."""
    return records.top_prices_per_category(read_table(spark, folder, "products"), TOP_PRICES)


def pm_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum fine-dust reading per calendar month."""
    return records.pm_monthly(read_table(spark, folder, "pm_readings"))


def pm_season_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fine-dust reading per season."""
    return records.pm_by_season(read_table(spark, folder, "pm_readings"))


def approx_pm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of readings per season."""
    return sketches.approx_quantiles(read_table(spark, folder, "pm_readings"), "pm",
                                     {"pm_p50": 0.5, "pm_p90": 0.9}, by=["season"])


def pm_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-dust concentration of every hour, gaps filled on a straight line."""
    return records.hourly_series(read_table(spark, folder, "pm_readings"))
