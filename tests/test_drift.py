"""Shifts between deliveries and days, on values made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from plantgrid.operators import drift
from plantgrid.operators.drift import delivery_drift


def _brute_force(now, then):
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    median = lambda values: sorted(values)[(len(values) - 1) // 2]
    return median(now), median(then), max(abs(share(now, v) - share(then, v)) for v in {*now, *then})


def test_delivery_drift_against_brute_force(spark):
    rng = random.Random(3)
    months = [dt.datetime(2019, m, 5) for m in (1, 2, 6)]
    deliveries = {
        "same": [[1.0, 2.0, 2.0]] * 3,
        "apart": [[1.0, 2.0], [5.0, 6.0, 7.0], [-4.0]],
        "many": [[rng.gauss(i, 1) for _ in range(900 + i)] for i in range(3)],
        None: [[0.0, -0.0, 1.0], [1.0], [float(rng.randint(0, 4)) for _ in range(50)]],
    }
    rows = [(p, at, v) for p, lists in deliveries.items() for at, values in zip(months, lists) for v in values]
    rows += [("same", months[0], None), ("same", None, 9.0), ("once", months[1], 1.0), ("same", dt.datetime(2019, 4, 1), float("nan"))]
    got = delivery_drift(spark.createDataFrame(rows, "point string, loaded_at timestamp_ntz, value double")).collect()
    assert len(got) == 8
    for r in got:
        i = [m.month for m in months].index(r.delivery.month)
        now, then = deliveries[r.point][i], deliveries[r.point][i - 1]
        assert (r.previous.month, r.rows, r.previous_rows) == (months[i - 1].month, len(now), len(then))
        assert (r["median"], r.previous_median, r.distance) == pytest.approx(_brute_force(now, then), abs=1e-12)


def test_finding_a_values_cell_is_compiled(spark):
    counts = spark.range(1000).selectExpr("'P' AS point", "date'2018-01-01' AS delivery", "double(id) AS value", "1L AS n")
    cells = drift._with_cells(counts)
    assert "lambda" not in cells._jdf.queryExecution().optimizedPlan().toString()
    found = [r.cell for r in cells.orderBy("value").collect()]
    assert found == sorted(found) and set(found) == set(range(drift.CELLS))
