"""Coin cross-sections against plain Python and NumPy on small listings with gaps, copies and missing figures."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodring.plans import coins
from moodring.plans.index import pooled_index, sentiment_index
from moodring.sources.tables import SNAPSHOT_TABLES, TABLE_SCHEMAS, read_table

START = dt.date(2024, 1, 1)


def listing_rows():
    rng = random.Random(6)
    rows = []
    for panel in ("a", "b"):
        for day in (0, 1, 2, 5, 6, 9, 10):
            names = rng.sample([f"c{i}" for i in range(9)], 6)
            for pos, name in enumerate([*names, names[0]], 1):
                figure = lambda: rng.choice([rng.uniform(1, 9), rng.uniform(1, 9), rng.uniform(1, 9), None, float("nan"), 0.0])
                for fetch in range(rng.randint(1, 2)):
                    row = (panel, START + dt.timedelta(day), 1, pos, name, name.upper(), figure(), figure(), 1.0, dt.datetime(2024, 2, 1 + fetch))
                    rows += [row] * rng.randint(1, 2)
    return rows + [("a", START + dt.timedelta(3), 1, 1, "c1", "C1", 0.0, 5.0, 1.0, dt.datetime(2024, 2, 1)), ("b", START + dt.timedelta(20), 1, 1, "late", "L", None, None, None, dt.datetime(2024, 2, 1))]


@pytest.fixture(scope="module")
def rows():
    return listing_rows()


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["coin_listings"])


def number(x):
    return None if x is None or x != x else x


def tops(rows, n):
    """Per panel, its listings in order: (day, first n capped rows as (coin, cap, price))."""
    latest = {}
    for r in rows:
        slot = (r[0], r[1], r[2], r[3])
        if slot not in latest or r[9] > latest[slot][9]:
            latest[slot] = r
    out = defaultdict(dict)
    for (panel, day, _, _), r in sorted(latest.items(), key=lambda x: x[0]):
        if number(r[6]) is not None and len(out[panel].setdefault(day, [])) < n:
            out[panel][day].append((r[4], r[6], number(r[7])))
    return {panel: sorted(days.items()) for panel, days in out.items()}


def test_attribution_adds_up_to_the_change(table, rows):
    want = {}
    for panel, days in tops(rows, 5).items():
        parts = []
        for day, listed in days:
            if whole := sum(cap for _, cap, _ in listed):
                part = defaultdict(float)
                for coin, cap, price in listed:
                    part[coin] += (price or 0) * cap / whole
                parts.append((day, part))
        for (_, old), (day, new) in zip(parts, parts[1:]):
            joined, left, stayed = new.keys() - old.keys(), old.keys() - new.keys(), new.keys() & old.keys()
            want[panel, day] = (sum(new.values()) - sum(old.values()), sum(new[c] for c in joined), -sum(old[c] for c in left), sum(new[c] - old[c] for c in stayed), len(joined), len(left))
    got = {(r.panel, r.run_date): tuple(r)[2:] for r in coins.price_index_attribution(table, 5).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert all(change == pytest.approx(sum(parts[:3])) for change, *parts in got.values())


def test_chained_level_ignores_coins_that_come_and_go(table, rows):
    want = {}
    for panel, days in tops(rows, 5).items():
        level, old = 100.0, None
        for day, listed in days:
            new = {}
            for coin, cap, price in listed:
                new.setdefault(coin, (cap, price))
            both = [c for c in new if old and c in old and (new[c][1] or 0) > 0 and (old[c][1] or 0) > 0 and old[c][0] > 0]
            gain = None if old is None else sum(old[c][0] * new[c][1] / old[c][1] for c in both) / sum(old[c][0] for c in both) - 1 if both else 0.0
            level, old = level * (1 + (gain or 0)), new
            want[panel, day] = (len(both), gain, level)
    got = {(r.panel, r.run_date): tuple(r)[2:] for r in coins.chained_market_index(table, 5).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def daily(rows, figures):
    best = {}
    for r in rows:
        if all((number(r[f]) or 0) > 0 for f in figures):
            key = (r[0], r[4], r[1])
            rank = (-r[9].timestamp(), r[2], r[3])
            if key not in best or rank < best[key][0]:
                best[key] = (rank, r)
    return {key: r for key, (_, r) in best.items()}


def moods(spark):
    rng = random.Random(7)
    values = {(panel, START + dt.timedelta(day)): None if day == 0 else rng.uniform(-1, 1) for panel in "ab" for day in range(10)}
    return values, spark.createDataFrame([(*k, v) for k, v in values.items()], "panel string, date date, delta_sentiment double")


def test_beta_is_the_least_squares_slope(spark, table, rows):
    changes, index = moods(spark)
    series = defaultdict(list)
    for (panel, coin, day), r in sorted(daily(rows, [7]).items()):
        series[panel, coin].append((day, r[7]))
    got = {(r.panel, r.coin_id): (r.days, r.beta) for r in coins.coin_sentiment_beta(table, index).collect()}
    assert got.keys() == {(r[0], r[4]) for r in rows}
    for key, found in got.items():
        prices = series[key]
        pairs = [(changes.get((key[0], day)), price / old - 1) for (_, old), (day, price) in zip(prices, prices[1:])]
        pairs = [p for p in pairs if p[0] is not None]
        slope = np.polyfit(*zip(*pairs), 1)[0] if len({x for x, _ in pairs}) > 1 else None
        assert found == (len(pairs), pytest.approx(slope) if slope is not None else None)


def test_size_returns_follow_the_days_mood(spark, table, rows):
    changes, index = moods(spark)
    listed = daily(rows, [6, 7])
    want = defaultdict(list)
    for (panel, coin, day), r in listed.items():
        later = sorted(d for p, c, d in listed if (p, c) == (panel, coin) and d > day)
        caps = [x[6] for (p, _, d), x in listed.items() if (p, d) == (panel, day)]
        if later and changes.get((panel, day)) is not None:
            decile = 1 + 10 * sum(cap < r[6] for cap in caps) // len(caps)
            want[panel, decile, changes[panel, day] > 0].append(listed[panel, coin, later[0]][7] / r[7] - 1)
    got = {(r.panel, r.decile, r.rose): (r.returns, r.mean_return) for r in coins.sentiment_size_returns(table, index).collect()}
    assert got.keys() == want.keys() and all(got[k] == (len(v), pytest.approx(np.mean(v))) for k, v in want.items())


def test_the_pooled_index_of_equal_panels_is_theirs(spark, data_dir):
    root = str(data_dir / "sf0.001")
    tables = [read_table(spark, root, name) for name in SNAPSHOT_TABLES.values()]
    one = sentiment_index(*tables)
    panel = one.first().panel
    own = [t.where(F.col("panel") == panel) for t in tables]
    twice = [t.unionByName(t.withColumn("panel", F.lit("copy"))) for t in own]
    want = {r.date: r.sentiment for r in one.where(F.col("panel") == panel).collect()}
    assert {r.date: r.sentiment for r in pooled_index(*twice).collect()} == pytest.approx(want)
