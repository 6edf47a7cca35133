import pytest

from tallyflow.plans import records
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (records.student_records_load, records.STUDENT_RECORDS_SQL),
    (records.students_age_filter, records.STUDENTS_AGE_FILTER_SQL),
    (records.student_gpa_by_age, records.STUDENT_GPA_BY_AGE_SQL),
    (records.people_with_city, records.PEOPLE_WITH_CITY_SQL),
    (records.people_without_city, records.PEOPLE_WITHOUT_CITY_SQL),
    (records.city_population, records.CITY_POPULATION_SQL),
    (records.products_top_prices_per_category, records.PRODUCTS_TOP_PRICES_SQL),
    (records.pm_monthly_mean, records.PM_MONTHLY_SQL),
    (records.pm_season_mean, records.PM_SEASON_SQL),
])
def test_matches_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_pm_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, rows = duckdb_rows(folder, "SELECT season, list(pm ORDER BY pm) FROM pm_readings WHERE pm IS NOT NULL GROUP BY season")
    values = dict(rows)
    got = records.approx_pm_quantiles(spark, folder).collect()
    assert {r.season for r in got} == set(values)
    for r in got:
        vals = values[r.season]
        n = len(vals)
        for q, v in ((0.5, r.pm_p50), (0.9, r.pm_p90)):
            assert v in vals
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
