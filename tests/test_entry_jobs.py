"""Entry-point jobs: vintages, daily refresh, history backfill and the published index."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodring.jobs import index as index_jobs
from moodring.jobs import storage
from moodring.plans import refresh
from moodring.plans.index import sentiment_index
from moodring.sources.sinks import read_snapshot, snapshot_schema
from moodring.sources.tables import SNAPSHOT_TABLES, batch_of, read_table
from tests.compare import assert_same_rows


def landed(spark, root):
    return {source: read_table(spark, root, name) for source, name in SNAPSHOT_TABLES.items()}


def test_last_vintage_equals_the_full_index(spark, data_dir):
    root = str(data_dir / "sf0.001")
    vintages = storage.index_vintages(spark, root)
    last = vintages.agg(F.max("run_date")).first()[0]
    got = vintages.where(F.col("run_date") == last).drop("run_date").toPandas()
    assert_same_rows(index_jobs.sentiment_index(spark, root).toPandas(), got, rtol=1e-9, atol=1e-9)
    firsts = vintages.groupBy("panel", "run_date").agg(F.max("date").alias("d")).where(F.col("d") > F.col("run_date"))
    assert firsts.count() == 0, "a vintage used a date after its run date"


def test_index_build_publishes_index_and_diagnostics(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    got = refresh.build_and_publish(spark, landed(spark, root), scratch)
    assert_same_rows(index_jobs.sentiment_index(spark, root).toPandas(), got.toPandas())
    for name in ("selection", "loadings", "explained_variance"):
        assert spark.read.parquet(f"{scratch}/published/{name}").count() > 0


def test_a_second_build_replaces_the_published_index_and_a_failed_one_leaves_it(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    rows = refresh.build_and_publish(spark, landed(spark, root), scratch).count()
    last = spark.read.parquet(f"{scratch}/published/index").agg(F.max("date")).first()[0]
    earlier = {source: files.where(F.col("obs_date") < F.lit(last)) for source, files in landed(spark, root).items()}
    fewer = refresh.build_and_publish(spark, earlier, scratch).count()
    assert 0 < fewer < rows and spark.read.parquet(f"{scratch}/published/index").count() == fewer
    with pytest.raises(Exception, match="made-up failure"):
        index = spark.read.parquet(f"{scratch}/published/index")
        broken = index.withColumn("sentiment", F.raise_error(F.lit("made-up failure")).cast("double"))
        refresh.publish({"selection": index.limit(1), "index": broken}, scratch)
    assert spark.read.parquet(f"{scratch}/published/index").count() == fewer
    assert spark.read.parquet(f"{scratch}/published/selection").columns == ["panel", "proxy", "corr_current", "corr_lag", "use_lag"]


def test_a_backfill_keeps_the_history_of_panels_without_a_response(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    payloads, chunks = (read_table(spark, root, name) for name in ("feed_payloads", "interest_chunks"))
    other = payloads.withColumns({"panel": F.lit("other"), "payload_id": -F.col("payload_id") - 1})
    refresh.history_backfill(spark, payloads.unionByName(other), chunks, "2025-12-31", scratch)
    before = refresh.read_store(spark, scratch, "market").toPandas()
    panel = before.panel.min()
    refresh.history_backfill(spark, payloads.where(F.col("panel") == panel), chunks.limit(0), "2025-12-31", scratch)
    assert before.panel.nunique() > 1
    assert_same_rows(before, refresh.read_store(spark, scratch, "market").toPandas())


def refreshed(spark, root, payloads, day, store):
    return refresh.daily_refresh(spark, landed(spark, root), read_table(spark, root, "coin_listings"), payloads,
                                 read_table(spark, root, "interest_chunks"), day, store)


def test_daily_refresh_keeps_days_apart_and_a_bad_source_does_not_block(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    payloads = read_table(spark, root, "feed_payloads")
    # Made-up breakage: every stats response is truncated.
    broken = payloads.withColumn("body", F.when(F.col("source") == "stats", F.lit('{"estimated_transaction_volume_usd": 1')).otherwise(F.col("body")))
    first = refreshed(spark, root, broken, "2025-12-30", scratch).toPandas()
    second = refreshed(spark, root, broken, "2025-12-31", scratch).toPandas()
    assert {"market", "social", "interest"} == {*first.source} == {*second.source}
    assert spark.read.parquet(f"{scratch}/rejects").where("source = 'stats' AND reason = 'malformed'").count() > 0
    stored = refresh.read_store(spark, scratch, "interest").select("batch").distinct().toPandas()
    assert {*stored.batch} == {"2025-12-30", "2025-12-31"}
    before = refresh.read_store(spark, scratch, "social").toPandas()
    again = refreshed(spark, root, broken, "2025-12-31", scratch).toPandas()
    assert_same_rows(second, again)
    assert_same_rows(before, refresh.read_store(spark, scratch, "social").toPandas())


def test_replaying_the_archive_equals_history_and_a_refresh_a_day(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    recent = F.lit("2025-12-29").cast("date")
    payloads = read_table(spark, root, "feed_payloads").where(F.to_date("landed_at") >= recent)
    listings = read_table(spark, root, "coin_listings").where(F.to_date("fetched_at") >= recent)
    history = read_table(spark, root, "feed_payloads").where(F.col("request").rlike("days=365|2years|limit=730")).withColumn(
        "landed_at", F.col("landed_at") + F.expr("make_interval(0, 0, 0, datediff(DATE'2025-12-29', to_date(landed_at)))"))
    payloads, chunks = payloads.unionByName(history), read_table(spark, root, "interest_chunks")
    last = payloads.select(F.to_date("landed_at").alias("d")).unionByName(listings.select(F.to_date("fetched_at").alias("d"))).agg(F.max("d")).first()[0]
    refresh.replay_archive(spark, listings, payloads, chunks, f"{scratch}/once")
    refresh.history_backfill(spark, payloads, chunks, last.isoformat(), f"{scratch}/daily")
    day = dt.date(2025, 12, 29)
    while day <= last:
        for source, rows in refresh.daily_batches(listings, payloads, chunks, day.isoformat()).items():
            refresh.replace_batches(spark, rows, f"{scratch}/daily", source)
        day += dt.timedelta(1)
    for source in refresh.SOURCES:
        stored = [refresh.read_store(spark, f"{scratch}/{way}", source).toPandas() for way in ("daily", "once")]
        assert len(stored[0]) > 0
        assert_same_rows(*stored)


def test_a_late_response_rebuilds_its_own_run_date(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    payloads = read_table(spark, root, "feed_payloads")
    day = F.lit("2025-12-31").cast("date")
    late = payloads.where((F.to_date("landed_at") == day) & (F.col("run_date") < day)).count()
    rows = payloads.where("source = 'global' AND run_date = '2025-12-20'")
    moved = payloads.join(rows.select("payload_id"), "payload_id", "left_anti").unionByName(
        rows.withColumn("landed_at", F.lit("2025-12-31 05:00:00").cast("timestamp")))
    got = refreshed(spark, root, moved, "2025-12-31", scratch).where("source = 'market'").toPandas()
    assert "2025-12-20" in {str(d) for d in got.run_date}, late
    stored = refresh.stored_snapshots(spark, landed(spark, root), scratch)["market"]
    panels = lambda df: {(r.panel, r.file_name) for r in df.select("panel", "file_name").distinct().collect()}
    assert panels(landed(spark, root)["market"]) <= panels(stored)


def test_history_backfill_stores_one_history_batch_per_source(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    got = refresh.history_backfill(spark, read_table(spark, root, "feed_payloads"), read_table(spark, root, "interest_chunks"), "2025-12-31", scratch)
    assert {r.source for r in got.select("source").distinct().collect()} == {"market", "onchain", "social", "interest"}
    for source in refresh.SOURCES:
        assert {r.batch for r in refresh.read_store(spark, scratch, source).select("batch").distinct().collect()} == {"backfill"}


def test_a_middle_vintage_equals_the_index_of_batches_stored_by_then(spark, data_dir):
    root = str(data_dir / "sf0.001")
    vintages = storage.index_vintages(spark, root)
    dates = sorted(r.run_date for r in vintages.select("run_date").distinct().collect())
    middle = dates[len(dates) // 2]
    tables = landed(spark, root)
    by_then = {}
    for source, files in tables.items():
        batch = batch_of("file_name", source)
        stored = (batch == "backfill") | (F.try_to_date(batch, "yyyy-MM-dd") <= F.lit(middle))
        by_then[source] = files.where(stored)
    expected = sentiment_index(by_then["market"], by_then["onchain"], by_then["interest"], by_then["social"])
    got = vintages.where(F.col("run_date") == F.lit(middle)).drop("run_date")
    assert_same_rows(expected.toPandas(), got.toPandas(), rtol=1e-9, atol=1e-9)


def test_revisions_match_a_pandas_diff_of_vintages(spark, data_dir):
    root = str(data_dir / "sf0.001")
    vint = refresh.index_vintages(spark, landed(spark, root)).toPandas()
    got = refresh.index_revisions(spark.createDataFrame(vint)).toPandas()
    rows = []
    for panel, g in vint.groupby("panel"):
        runs = sorted(g["run_date"].unique())
        for prev, cur in zip(runs, runs[1:]):
            a = g[g["run_date"] == cur].set_index("date")["sentiment"]
            b = g[g["run_date"] == prev].set_index("date")["sentiment"]
            shared = a.index.intersection(b.index)
            if len(shared) == 0:
                continue
            d = (a[shared] - b[shared]).abs()
            rows.append((panel, cur, prev, len(shared), d.max(), d.mean(),
                         float(np.mean(np.sign(a[shared]) * np.sign(b[shared])))))
    expected = pd.DataFrame(rows, columns=["panel", "run_date", "prev_run_date", "shared_dates", "max_abs_revision",
                                           "mean_abs_revision", "sign_agreement"])
    assert_same_rows(expected, got, rtol=1e-7, atol=1e-9)


def test_vintages_are_derived_where_they_are_fitted_and_never_shuffled(spark, data_dir):
    vintages = storage.index_vintages(spark, str(data_dir / "sf0.001"))
    plan = vintages._jdf.queryExecution().executedPlan().toString()
    derived = plan.index("Generate explode(run_dates")
    assert "Exchange" not in plan[:derived] and "Join" not in plan[:derived]


def test_a_vintage_without_dates_of_the_previous_one_revises_nothing(spark):
    day = dt.date(2025, 1, 1)
    run = [day + dt.timedelta(i) for i in range(4)]
    # Made-up vintages: the second shares no date with the first, the third skips it for one date.
    rows = [("p", run[0], day, 1.0), ("p", run[1], run[1], 2.0), ("p", run[2], day, 5.0), ("p", run[2], run[1], 3.5), ("p", run[3], day, -5.0)]
    got = refresh.index_revisions(spark.createDataFrame(rows, "panel string, run_date date, date date, sentiment double"))
    assert sorted(map(tuple, got.collect())) == [("p", run[2], run[1], 1, 1.5, 1.5, 1.0), ("p", run[3], run[2], 1, 10.0, 10.0, -1.0)]
