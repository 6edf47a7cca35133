import random

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import duration_model
from tallyflow.plans import zones


def test_learns_zone_and_hour_effects(spark):
    # Made-up zoned trips: duration grows with the zone distance and in the morning peak.
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        pz, dz = rng.randint(1, 20), rng.randint(1, 20)
        pickup = 1_356_998_400_000 + rng.randint(0, 365 * 24) * 3_600_000
        hour = (pickup // 3_600_000) % 24
        d = 300 + 60 * abs(pz - dz) + (400 if 7 <= hour <= 9 else 0) + rng.gauss(0, 30)
        rows.append(("L", "B", "B", pickup, pickup + int(d * 1000), pz, dz))
    trips = spark.createDataFrame(rows, "license string, pickup_borough string, drop_borough string, "
                                        "pickup_ts long, dropoff_ts long, pickup_zone_id int, dropoff_zone_id int")
    data = duration_model.feature_rows(trips)
    train, test = data.randomSplit([0.8, 0.2], seed=1)
    m = duration_model.evaluate(duration_model.fit(train), train, test).first()
    assert m.n_train + m.n_test == 4000
    assert m.r2 > 0.8 and m.rmse < 0.5 * m.baseline_rmse


def test_implausible_trips_are_held_out_but_not_learnt_from(spark):
    # Made-up trips: every tenth takes no time or more than a day.
    rows = [(0, 600_000 if i % 10 else (i % 20) * 10_000_000, i % 5, 1) for i in range(400)]
    data = duration_model.feature_rows(spark.createDataFrame(
        rows, "pickup_ts long, dropoff_ts long, pickup_zone_id int, dropoff_zone_id int"))
    m = duration_model.evaluate(duration_model.fit(data, [0.01]), data, data).first()
    assert (m.n_train, m.n_left_out, m.n_test) == (360, 40, 400)
    assert m.rmse > 1000


def test_model_job_reports_held_out_metrics(spark, data_root):
    m = zones.trip_duration_model(spark, f"{data_root}/sf0.01").first()
    assert m.n_train > 0 and m.n_test > 0
    # Durations in this table carry little signal; the model must at least not lose to the mean.
    assert m.rmse <= 1.05 * m.baseline_rmse


def test_trips_with_equal_features_are_summed_up_without_loss(spark):
    # Made-up trips: 40 pairs of zones, 3,000 trips, one of them alone in its combination.
    rng = random.Random(3)
    rows = [(i % 5, 1, i % 8, i % 5, f"{i % 8}>{i % 5}", 100.0 + 50 * (i % 8) + rng.random() * 500) for i in range(3000)]
    rows.append((23, 6, 9, 9, "9>9", 77.0))
    trips = spark.createDataFrame(rows, "pickup_hour int, pickup_dow int, pickup_zone_id int, dropoff_zone_id int, "
                                        "zone_pair string, duration_s double")
    grouped = duration_model.grouped(trips).collect()
    assert len(grouped) == 2 * 40 + 1
    assert sum(row.weight for row in grouped) == pytest.approx(3001)
    for guess in (0.0, 444.0):
        # Squared errors decide the model and its penalty.
        assert sum(row.weight * (row.duration_s - guess * row.pickup_zone_id) ** 2 for row in grouped) == pytest.approx(
            sum((row[5] - guess * row[2]) ** 2 for row in rows))


def test_predictions_are_those_of_the_model(spark):
    # Made-up trips; some have categories that were not learnt from, or none.
    row = "pickup_hour int, pickup_dow int, pickup_zone_id int, dropoff_zone_id int, zone_pair string, duration_s double"
    known = spark.createDataFrame([(i % 24, i % 7, i % 5, i % 3, f"{i % 5}>{i % 3}", 60.0 + i % 5 * 100 + i % 24) for i in range(500)], row)
    model = duration_model.fit(known, [0.01])
    asked = known.limit(50).union(spark.createDataFrame([(3, 2, 77, 1, "77>1", 5.0), (None, 2, None, 1, "1", 5.0)], row))
    hasher, regression = model.stages
    both = duration_model.predictions(model.transform(asked), hasher, [regression, regression]).collect()
    assert len(both) == 52
    for found in both:
        assert found.prediction0 == found.prediction1 == pytest.approx(found.prediction)
