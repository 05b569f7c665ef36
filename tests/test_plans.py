"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import importlib

import pytest

from moodring.jobs import index, listings, payloads


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_limits_each_day_before_the_shuffle(spark, data_dir):
    text = plan_text(listings.top_n_by_cap(spark, str(data_dir / "sf0.001")))
    assert text.count("WindowGroupLimit") >= 2, "expected a partial limit below the exchange and a final one"


def test_listing_totals_read_only_needed_columns(spark, data_dir):
    text = plan_text(listings.cap_weighted_index(spark, str(data_dir / "sf0.001")))
    assert "coin_id" not in text and "symbol" not in text


@pytest.mark.parametrize("module,name", [
    ("index", "sentiment_index"), ("series", "proxy_panel"), ("listings", "market_totals"),
    ("payloads", "payload_rejects"), ("payloads", "listing_payload_snapshot"), ("history", "market_history_backfill"),
    ("audits", "stale_fill_runs"), ("interest", "chunk_seams"),
])
def test_no_cartesian_or_nested_loop_joins_and_no_row_udfs(spark, data_dir, module, name):
    job = getattr(importlib.import_module(f"moodring.jobs.{module}"), name)
    text = plan_text(job(spark, str(data_dir / "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_only_the_eigen_step_runs_python(spark, data_dir):
    text = plan_text(index.timing_selection(spark, str(data_dir / "sf0.001")))
    assert text.count("MapInPandas") == 1
    assert "MapInPandas" not in plan_text(payloads.listing_decode(spark, str(data_dir / "sf0.001")))


def test_market_charts_are_scanned_once(spark, data_dir):
    assert plan_text(payloads.market_chart_decode(spark, str(data_dir / "sf0.001"))).count("FileScan") == 1
