"""Property checks on random small inputs: precedence and rolling volatility against pandas."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moodring.operators.timeseries import rolling_std
from moodring.plans.series import source_series
from moodring.plans.snapshots import listing_totals
from tests.compare import assert_same_rows

FILES = ["social_2024-01-02.csv", "social_2024-01-03.csv", "social_2024-01-10.csv", "social_backfill.csv"]
D0 = dt.date(2024, 1, 1)

values = st.one_of(st.none(), st.just(math.nan), st.floats(-100, 100, allow_nan=False))
rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(FILES), st.integers(1, 6),
                          st.one_of(st.none(), st.integers(0, 5)), values), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_precedence_matches_pandas(spark, data):
    # (panel, file, line) must be unique, as in the stored tables.
    seen, unique = set(), []
    for panel, file_name, line, day, value in data:
        if (panel, file_name, line) not in seen:
            seen.add((panel, file_name, line))
            unique.append((panel, file_name, line, None if day is None else D0 + dt.timedelta(days=day), value))
    df = spark.createDataFrame(unique, "panel string, file_name string, line_no int, obs_date date, social_score double")
    got = {(r.panel, r.date): r.social_score for r in source_series(df, "social", ["social_score"]).collect()}
    frame = pd.DataFrame(unique, columns=["panel", "file_name", "line_no", "obs_date", "social_score"])
    frame = frame[frame["obs_date"].notna()].sort_values(["panel", "obs_date", "file_name", "line_no"])
    expected = {}
    for (panel, day), g in frame.groupby(["panel", "obs_date"]):
        v = g.iloc[0]["social_score"]
        expected[(panel, day)] = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(0, 1e5, allow_nan=False)), min_size=1, max_size=70))
def test_rolling_volatility_matches_pandas(spark, prices):
    df = spark.createDataFrame([("p", D0 + dt.timedelta(days=i), v) for i, v in enumerate(prices)],
                               "panel string, date date, x double")
    got = [r.v for r in rolling_std(df, "x", 30, "v").orderBy("date").collect()]
    expected = pd.Series(prices, dtype=float).rolling(30, min_periods=30).std().tolist()
    for g, e in zip(got, expected):
        if e is None or np.isnan(e):
            assert g is None
        else:
            assert g is not None and math.isclose(g, e, rel_tol=1e-7, abs_tol=1e-7)


prices = st.one_of(st.none(), st.floats(0.01, 1000, allow_nan=False))
caps = st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False))
listing_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 1), st.integers(1, 2), st.integers(1, 6),
                                  st.integers(0, 2), caps, prices, st.one_of(st.none(), st.floats(0, 1e6))),
                        min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(listing_rows, st.integers(1, 5))
def test_listing_totals_match_pandas(spark, data, n):
    t0 = dt.datetime(2024, 1, 1, 3)
    # One row per (slot, fetch time): rows equal in both are copies, as the table promises.
    slots = {}
    for panel, day, page, pos, fetch, cap, price, vol in data:
        slots.setdefault((panel, day, page, pos, fetch), (cap, price, vol))
    rows = [(p, D0 + dt.timedelta(days=d), pg, ps, "c", "s", cap, price, vol, t0 + dt.timedelta(hours=f))
            for (p, d, pg, ps, f), (cap, price, vol) in slots.items()]
    rows += rows[:3]  # exact repeats
    schema = ("panel string, run_date date, page int, pos int, coin_id string, symbol string, market_cap double, "
              "current_price double, total_volume double, fetched_at timestamp")
    got = listing_totals(spark.createDataFrame(rows, schema), n).toPandas()
    frame = pd.DataFrame(rows, columns=["panel", "run_date", "page", "pos", "coin_id", "symbol", "market_cap",
                                        "current_price", "total_volume", "fetched_at"])
    figures = ["market_cap", "current_price", "total_volume"]
    frame[figures] = frame[figures].astype(float)
    latest = frame.sort_values("fetched_at").groupby(["panel", "run_date", "page", "pos"]).tail(1)
    capped = latest[latest["market_cap"].notna()].sort_values(["panel", "run_date", "page", "pos"])
    top = capped.groupby(["panel", "run_date"]).head(n)
    expected = []
    for (panel, day), g in top.groupby(["panel", "run_date"]):
        cap_sum = g["market_cap"].sum()
        weighted = (g["current_price"].fillna(0.0) * g["market_cap"]).sum()
        expected.append((panel, day, None if cap_sum == 0 else weighted / cap_sum, cap_sum,
                         float(g["total_volume"].sum()), len(g)))
    exp = pd.DataFrame(expected, columns=["panel", "run_date", "price_index", "total_market_cap", "total_volume",
                                          "n_coins"])
    assert_same_rows(exp, got, rtol=1e-9, atol=1e-6)
