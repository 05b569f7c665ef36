"""Hand-computed edge cases of the operators, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from moodring.operators.factor import (
    component_loadings,
    component_scores,
    explained_variance,
    feature_moments,
    fit_first_component,
    standardize,
)
from moodring.operators.listings import cap_weighted_totals, latest_listing_rows, top_n_by_weight
from moodring.operators.timeseries import add_lags, first_difference, rolling_std, scale_to_max
from moodring.plans.index import index_model, index_outputs, lagged_panel, sentiment_index, timing_selection
from moodring.plans.series import build_panel, source_series
from moodring.sources.payloads import decode_market_chart, decode_stats_value, extract_embedded_series

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def files_df(spark, rows, values, schema_values):
    schema = "panel string, file_name string, line_no int, obs_date date, " + ", ".join(
        f"{v} double" for v in schema_values)
    return spark.createDataFrame(rows, schema)


def test_precedence_keeps_least_file_even_when_null(spark):
    rows = [("p", "social_2024-01-02.csv", 1, day(5), 1.0), ("p", "social_2024-01-03.csv", 1, day(5), 2.0),
            ("p", "social_backfill.csv", 9, day(5), 3.0)]
    got = source_series(files_df(spark, rows, None, ["social_score"]), "social", ["social_score"]).collect()
    assert [r.social_score for r in got] == [1.0]
    rows[0] = ("p", "social_2024-01-02.csv", 1, day(5), None)
    got = source_series(files_df(spark, rows, None, ["social_score"]), "social", ["social_score"]).collect()
    assert [r.social_score for r in got] == [None]


def listing(spark, rows):
    schema = ("panel string, run_date date, page int, pos int, coin_id string, symbol string, market_cap double, "
              "current_price double, total_volume double, fetched_at timestamp")
    t = dt.datetime(2024, 1, 1, 3)
    return spark.createDataFrame([("p", D0, 1, i + 1, f"c{i}", "s", cap, price, None, t)
                                  for i, (price, cap) in enumerate(rows)], schema)


def test_weighted_mean_counts_null_price_in_denominator(spark):
    df = listing(spark, [(10.0, 1.0), (20.0, 3.0)])
    assert cap_weighted_totals(top_n_by_weight(df, 100)).first().price_index == pytest.approx(17.5)
    df = listing(spark, [(10.0, 1.0), (20.0, 3.0), (None, 4.0)])
    row = cap_weighted_totals(top_n_by_weight(df, 100)).first()
    assert row.price_index == pytest.approx(8.75)
    assert row.total_volume == 0.0


def test_top_n_skips_null_caps(spark):
    df = listing(spark, [(1.0, None), (1.0, 5.0), (1.0, 3.0)])
    assert [r.market_cap for r in top_n_by_weight(df, 2).orderBy("rank").collect()] == [5.0, 3.0]


def test_refetch_keeps_latest_and_repeats_count_once(spark):
    schema = ("panel string, run_date date, page int, pos int, coin_id string, symbol string, market_cap double, "
              "current_price double, total_volume double, fetched_at timestamp")
    early, late = dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 9)
    rows = [("p", D0, 1, 1, "a", "A", 10.0, 1.0, 1.0, early), ("p", D0, 1, 1, "a", "A", 10.0, 1.0, 1.0, early),
            ("p", D0, 1, 1, "a", "A", 12.0, 1.5, 1.0, late), ("p", D0, 1, 2, "b", "B", 5.0, 2.0, 1.0, early),
            ("p", D0, 1, 2, "b", "B", 5.0, 2.0, 1.0, early)]
    got = latest_listing_rows(spark.createDataFrame(rows, schema)).orderBy("pos").collect()
    assert [(r.pos, r.market_cap) for r in got] == [(1, 12.0), (2, 5.0)]


def series_df(spark, values, dates=None):
    dates = dates or [day(i) for i in range(len(values))]
    return spark.createDataFrame([("p", d, v) for d, v in zip(dates, values)], "panel string, date date, x double")


def test_warm_up_volatility(spark):
    got = rolling_std(series_df(spark, [float(i) for i in range(1, 31)]), "x", 30, "vol").where("vol is not null")
    rows = got.collect()
    assert len(rows) == 1 and rows[0].vol == pytest.approx(8.803408, abs=1e-6)


def test_null_inside_series_breaks_thirty_windows(spark):
    values = [float(i) for i in range(1, 101)]
    values[49] = None
    got = rolling_std(series_df(spark, values), "x", 30, "vol").where("vol is not null").orderBy("date").collect()
    positions = [(r.date - D0).days + 1 for r in got]
    assert positions == list(range(30, 50)) + list(range(80, 101))


def test_max_scaling(spark):
    got = scale_to_max(series_df(spark, [2.0, None, 8.0]), ["x"]).orderBy("date").collect()
    assert [r.x for r in got] == [25.0, None, 100.0]
    got = scale_to_max(series_df(spark, [-1.0, 0.0]), ["x"]).orderBy("date").collect()
    assert [r.x for r in got] == [-1.0, 0.0]


def test_lags_count_rows_not_days(spark):
    dates = [day(i) for i in (0, 1, 2, 5, 6, 7, 20, 21, 22)]
    got = add_lags(series_df(spark, [float(i) for i in range(1, 10)], dates), ["x"], 7).orderBy("date").collect()
    assert [r.x_lag for r in got] == [0.0] * 7 + [1.0, 2.0]


def test_first_difference(spark):
    got = first_difference(series_df(spark, [1.0, 4.0, 2.0]), "x", "d").orderBy("date").collect()
    assert [r.d for r in got] == [None, 3.0, -2.0]


def panel_tables(spark, n, interest=None, social=None, onchain_value=None):
    """Made-up snapshot tables of one panel with ``n`` market days."""
    market = files_df(spark, [("p", f"market_{day(i)}.csv", 1, day(i), 100.0 + (i * 7919 % 97), 1e9 + i, None)
                              for i in range(n)], None, ["price_index", "dollar_volume", "total_market_cap"])
    onchain = files_df(spark, [("p", "onchain_backfill.csv", i + 1, day(i), 5e5 + (i * 31 % 17),
                                onchain_value if onchain_value is not None else 1e9 + (i * 13 % 29))
                               for i in range(n)], None, ["active_addresses", "chain_usd"])
    inter = files_df(spark, interest or [], None, ["search_interest"])
    soc = files_df(spark, social or [], None, ["social_score"])
    return market, onchain, inter, soc


def test_fill_carries_interest_only(spark):
    n = 32
    interest = [("p", "interest_backfill.csv", 1, day(30), 5.0)]
    social = [("p", "social_backfill.csv", 1, day(30), 5.0)]
    panel = build_panel(*panel_tables(spark, n, interest, social)).orderBy("date").collect()
    assert [r.search_interest for r in panel] == [0.0, 100.0, 100.0]
    assert [r.social_score for r in panel] == [0.0, 100.0, 0.0]


def test_constant_proxy_takes_the_lag_with_zero_loading(spark):
    lagged = lagged_panel(build_panel(*panel_tables(spark, 80, onchain_value=0.0)))
    model = index_model(lagged)
    sel = {r.proxy: r for r in timing_selection(model).collect()}
    assert sel["chain_usd"].use_lag and sel["chain_usd"].corr_current is None
    loads = {r.feature: r.loading for r in component_loadings(model).collect()}
    assert loads["chain_usd_lag"] == 0.0


def test_one_row_panel_scores_zero_and_takes_the_lags(spark):
    tables = panel_tables(spark, 30)
    out = index_outputs(*tables)
    assert [(r.sentiment, r.delta_sentiment) for r in out["index"].collect()] == [(0.0, None)]
    assert [(r.corr_current, r.corr_lag, r.use_lag) for r in out["selection"].collect()] == [(None, None, True)] * 7
    assert out["explained_variance"].first().explained_variance_ratio is None
    one = spark.createDataFrame([("p", 3.0, 4.0)], "panel string, a double, b double")
    model = fit_first_component(feature_moments(one, ["a", "b"]), ["a", "b"])
    assert model.count() == 0 and [r.score for r in component_scores(one, model, ["a", "b"]).collect()] == [0.0]


def test_single_market_without_keys_equals_its_panel(spark):
    tables = panel_tables(spark, 60)
    keyed = sentiment_index(*tables).drop("panel").orderBy("date").collect()
    alone = sentiment_index(*(t.drop("panel") for t in tables), keys=[]).orderBy("date").collect()
    assert len(keyed) == 31 and [tuple(r) for r in alone] == [pytest.approx(tuple(r)) for r in keyed]
    assert sentiment_index(*(t.drop("panel").limit(0) for t in tables), keys=[]).count() == 0
    rows = spark.createDataFrame([(1.0,), (3.0,)], "a double")
    assert sorted(r.a_z for r in standardize(rows, ["a"], keys=[]).collect()) == [-1.0, 1.0]
    model = fit_first_component(feature_moments(rows, ["a"], []), ["a"], [])
    assert sorted(r.score for r in component_scores(rows, model, ["a"], []).collect()) == pytest.approx([-1.0, 1.0])


def test_exact_principal_component(spark):
    df = spark.createDataFrame([("p", float(a), float(2 * a)) for a in (1, 2, 3, 4)], "panel string, a double, b double")
    model = fit_first_component(feature_moments(df, ["a", "b"]), ["a", "b"])
    loads = [r.loading for r in component_loadings(model).collect()]
    assert loads == pytest.approx([0.707107, 0.707107], abs=1e-6)
    scores = sorted(r.score for r in component_scores(df, model, ["a", "b"]).collect())
    assert scores == pytest.approx([-1.897367, -0.632456, 0.632456, 1.897367], abs=1e-6)
    assert explained_variance(model).first().explained_variance_ratio == pytest.approx(1.0)


def payloads_df(spark, rows):
    schema = ("payload_id bigint, panel string, source string, run_date date, page int, request string, "
              "landed_at timestamp, body string")
    t = dt.datetime(2024, 1, 2, 3)
    return spark.createDataFrame([(i + 1, "p", src, D0, 1, req, t, body) for i, (src, req, body) in enumerate(rows)],
                                 schema)


def test_utc_day_of_epoch_millis(spark):
    body = json.dumps({"prices": [[1704153599999, 1.0], [1704153600000, 2.0]],
                       "total_volumes": [[1704153599999, 10.0], [1704153600000, 20.0]]})
    got = decode_market_chart(payloads_df(spark, [("market_chart", "", body)])).orderBy("pos").collect()
    assert [r.date for r in got] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_absent_stats_field_counts_as_zero(spark):
    got = decode_stats_value(payloads_df(spark, [("stats", "", "{}"),
                                                 ("stats", "", '{"estimated_transaction_volume_usd": null}')]))
    assert [r.value for r in got.collect()] == [0.0]


def test_scraped_null_point_is_skipped(spark):
    # A made-up chatter page with one null point in its chart.
    page = '<script>new Dygraph(el, [["2024/01/01",10],["2024/01/02",null],["2024/01/03",12.5]], {});</script>'
    got = extract_embedded_series(payloads_df(spark, [("chatter_page", "", page)])).orderBy("pos").collect()
    assert [(r.pos, r.date, r.value) for r in got] == [(1, dt.date(2024, 1, 1), 10.0), (2, dt.date(2024, 1, 3), 12.5)]


def test_abs_correlation_against_numpy(spark):
    import numpy as np

    from moodring.operators.factor import abs_correlation

    xs = [1.0, 2.0, 4.0, 3.0, 7.0]
    ys = [2.0, 1.0, 5.0, 2.5, 9.0]
    df = spark.createDataFrame([("p", x, y, 1.0) for x, y in zip(xs, ys)], "panel string, x double, y double, k double")
    got = {r.feature: r.abs_corr for r in abs_correlation(df, ["x", "k"], "y").collect()}
    assert got["x"] == pytest.approx(abs(np.corrcoef(xs, ys)[0, 1]), abs=1e-12)
    assert got["k"] is None


def test_union_batches_fills_missing_columns(spark):
    from moodring.operators.sets import union_batches

    history = spark.createDataFrame([("p", 1.0)], "panel string, price_index double")
    daily = spark.createDataFrame([("p", 2.0, 9.0)], "panel string, price_index double, total_market_cap double")
    got = sorted((r.price_index, r.total_market_cap) for r in union_batches(history, daily).collect())
    assert got == [(1.0, None), (2.0, 9.0)]


def test_stamp_run_date(spark):
    from moodring.operators.timeseries import stamp_run_date

    df = spark.createDataFrame([("p", D0, 5.0)], "panel string, date date, v double")
    assert stamp_run_date(df, "2024-03-01").first().date == dt.date(2024, 3, 1)


def test_interest_from_wide_makes_keywords_a_key(spark):
    from moodring.plans.interest import interest_from_wide

    wide = spark.createDataFrame([("p", "2024-01-01", 10, 3), ("p", "2024-01-02", None, 4)],
                                 "panel string, date string, crypto int, defi int")
    got = sorted((r.keyword, r.date.isoformat(), r.search_interest)
                 for r in interest_from_wide(wide, ["crypto", "defi"]).collect())
    assert got == [("crypto", "2024-01-01", 10.0), ("crypto", "2024-01-02", None),
                   ("defi", "2024-01-01", 3.0), ("defi", "2024-01-02", 4.0)]
    assert interest_from_wide(wide.where("false"), ["crypto"]).count() == 0


def test_social_snapshot_uses_the_chosen_feed(spark):
    from moodring.plans.snapshots import social_snapshot

    # Made-up responses of one day: a score feed and a chatter page.
    score = json.dumps({"data": [{"value": "40", "timestamp": "1704067200"}]})
    page = '<script>new Dygraph(el, [["2024/01/01",7]]);</script>'
    payloads = payloads_df(spark, [("score_feed", "limit=7", score), ("chatter_page", "", page)])
    assert [r.social_score for r in social_snapshot(payloads).collect()] == [40.0]
    assert [r.social_score for r in social_snapshot(payloads, use_score_feed=False).collect()] == [7.0]


def test_project_rename_keeps_and_renames_mapped_columns(spark):
    from moodring.operators.joins import project_rename

    df = spark.createDataFrame([("2024-01-01", 1.0, 2.0)], "date string, `crypto_index` double, `address #` double")
    got = project_rename(df, {"date": "date", "address #": "active_addresses"})
    assert got.columns == ["date", "active_addresses"] and got.first().active_addresses == 2.0


def test_override_metric_drops_rows_without_the_figure(spark):
    from moodring.operators.joins import override_metric

    totals = spark.createDataFrame([("p", D0, 5.0), ("p", day(1), 6.0)], "panel string, date date, dollar_volume double")
    other = spark.createDataFrame([("p", D0, 50.0)], "panel string, date date, dollar_volume double")
    assert [(r.date, r.dollar_volume) for r in override_metric(totals, other, "dollar_volume").collect()] == [(D0, 50.0)]
