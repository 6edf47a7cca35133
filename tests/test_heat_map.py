import datetime

import numpy as np
import pytest

from tallyflow.operators.heat_map import hot_spots


def test_hot_spots_agree_with_a_full_grid(spark):
    day = 86_400_000
    points = [(15706, -74.10, 40.50), (15706, -74.095, 40.51), (15707, -74.09, 40.50), (16070, -73.701, 40.919),
              (15800, -73.98, 40.75), (15800, -73.98, 40.75), (15801, -73.97, 40.76)]
    outside = [(15705, -73.98, 40.75), (15800, -73.70, 40.75), (15800, float("nan"), 40.75), (15800, 0.0, 40.92)]
    clean = spark.createDataFrame([(d * day + 5, x, y) for d, x, y in points + outside], "pickup_ts long, pickup_lon double, pickup_lat double")
    grid = np.zeros((365, 40, 42))
    for d, x, y in points:
        grid[d - 15706, int(np.floor(round(x * 100, 6))) + 7410, int(np.floor(round(y * 100, 6))) - 4050] += 1
    n, found = grid.size, hot_spots(clean).collect()
    assert len(found) == np.count_nonzero(grid)
    for row in found:
        at = ((row.day - datetime.date(2013, 1, 1)).days, row.west + 7410, row.south - 4050)
        near = grid[tuple(slice(max(0, i - 1), i + 2) for i in at)]
        m = near.size
        score = (near.sum() - m * grid.mean()) / (grid.std() * np.sqrt((n * m - m * m) / (n - 1)))
        assert row.n_pickups == grid[at] and row.score == pytest.approx(score)
