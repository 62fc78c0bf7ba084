"""Chunked ordered operations agree with a plain per-key computation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from plantgrid.operators.ordered import (
    forward_fill,
    next_in_order,
    running_sum,
    with_previous,
    with_row_index,
)
from plantgrid.operators.resample import regular_grid

T0 = dt.datetime(2018, 1, 1)


def _rows(n=300, seed=7):
    rng = random.Random(seed)
    rows = []
    for key in ("a", "b", "c"):
        t = T0
        for _ in range(n):
            t = t + dt.timedelta(seconds=rng.choice([20, 40, 3600, 86_400, 200_000]))
            v = None if rng.random() < 0.3 else float(rng.randint(0, 5))
            rows.append((key, t, v))
    rows.append(("d", T0, None))
    rows.append(("e", T0 + dt.timedelta(days=3), 4.0))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, date timestamp_ntz, v double")


def test_forward_fill_matches_pandas(spark):
    rows = _rows()
    got = (
        forward_fill(_frame(spark, rows), ["k"], "date", ["v"], chunk_seconds=3 * 86_400)
        .toPandas()
        .sort_values(["k", "date"])
        .reset_index(drop=True)
    )
    pdf = pd.DataFrame(rows, columns=["k", "date", "v"]).sort_values(["k", "date"])
    pdf["v"] = pdf.groupby("k")["v"].transform(lambda s: s.ffill().bfill())
    pdf = pdf.reset_index(drop=True)
    assert got["v"].fillna(-1).tolist() == pdf["v"].fillna(-1).tolist()


def test_previous_running_sum_index_next(spark):
    rows = _rows()
    df = _frame(spark, rows)
    prev = with_previous(df, ["k"], "date", ["v"], chunk_seconds=86_400).toPandas()
    cum = running_sum(df, ["k"], "date", ["v"], chunk_seconds=86_400).toPandas()
    idx = with_row_index(df, ["k"], "date", total="n", chunk_seconds=86_400).toPandas()
    nxt = next_in_order(df, ["k"], "date", "nx", chunk_seconds=86_400).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "date", "v"]).sort_values(["k", "date"])
    g = pdf.groupby("k")
    pdf["prev_v"] = g["v"].shift(1)
    pdf["v_cum"] = g["v"].transform(lambda s: s.fillna(0).cumsum())
    pdf["row_index"] = g.cumcount()
    pdf["n"] = g["v"].transform("size")
    pdf["nx"] = g["date"].shift(-1)
    for got, col in ((prev, "prev_v"), (cum, "v_cum"), (idx, "row_index"), (idx, "n"), (nxt, "nx")):
        merged = pdf.merge(got[["k", "date", col]], on=["k", "date"], suffixes=("", "_got"))
        assert len(merged) == len(pdf)
        a = merged[col].astype(object).where(merged[col].notna(), None).tolist()
        b = merged[f"{col}_got"].astype(object).where(merged[f"{col}_got"].notna(), None).tolist()
        assert a == b, col


def test_regular_grid_matches_dense_expansion(spark):
    step = 3600
    rows = [
        ("p", T0, None),
        ("p", T0 + dt.timedelta(hours=1), 1.0),
        ("p", T0 + dt.timedelta(hours=5), None),
        ("p", T0 + dt.timedelta(days=2, hours=3), 3.0),
        ("p", T0 + dt.timedelta(days=2, hours=4), None),
        ("q", T0, 7.0),
    ]
    df = spark.createDataFrame(rows, "point string, date timestamp_ntz, value double")
    got = regular_grid(df, step).drop("_day").toPandas().sort_values(["point", "date"])
    p = got[got.point == "p"]
    assert len(p) == (2 * 24 + 4) + 1
    assert p["filled"].isna().sum() == 0
    assert p["filled"].iloc[0] == 1.0 and p["filled"].iloc[-1] == 3.0
    assert p["value"].notna().sum() == 2
    q = got[got.point == "q"]
    assert q["filled"].tolist() == [7.0]


def test_regular_grid_fill_example(spark):
    rows = [("p", T0 + dt.timedelta(seconds=20 * i), v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "point string, date timestamp_ntz, value double")
    got = regular_grid(df, 20).toPandas().sort_values("date")
    assert got["filled"].tolist() == [1.0, 1.0, 1.0, 3.0, 3.0]
