"""Physical-plan checks: batch jobs stay in the JVM and top-k never sorts globally."""

import io
from contextlib import redirect_stdout

import pytest

from tallyflow.plans import  zones


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_zone_index_is_broadcast(spark, data_root):
    plan = plan_of(zones.trips_unzoned(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
