"""Snapshot tables: replaceable batches, history replacement, index publishing and CSV scans."""

from __future__ import annotations

import datetime as dt
import glob
import os
import subprocess
import sys

from pyspark.sql import functions as F

from moodring.sources.sinks import read_snapshot, snapshot_schema, write_history, write_index, write_snapshot
from moodring.sources.tables import landed_lines, scan_snapshot_csv

SCHEMA = snapshot_schema(["social_score"])
COLUMNS = "panel string, batch string, file_name string, line_no int, obs_date date, social_score double"


def rows(spark, batch, values):
    return spark.createDataFrame(
        [("p", batch, f"social_{batch}.csv", i + 1, dt.date(2024, 1, i + 1), v) for i, v in enumerate(values)], COLUMNS)


def stored(spark, path):
    return {(r.batch, r.line_no): r.social_score for r in read_snapshot(spark, path, SCHEMA).collect()}


def test_rewriting_a_batch_replaces_only_that_batch(spark, scratch):
    path = f"{scratch}/social"
    write_snapshot(rows(spark, "2024-01-02", [1.0, 2.0]), path)
    write_snapshot(rows(spark, "2024-01-03", [3.0]), path)
    write_snapshot(rows(spark, "2024-01-02", [9.0]), path)
    assert stored(spark, path) == {("2024-01-02", 1): 9.0, ("2024-01-03", 1): 3.0}
    before = stored(spark, path)
    write_snapshot(rows(spark, "2024-01-02", [9.0]), path)
    assert stored(spark, path) == before


def test_empty_write_changes_nothing(spark, scratch):
    path = f"{scratch}/social"
    write_snapshot(rows(spark, "2024-01-02", [1.0]), path)
    write_snapshot(rows(spark, "2024-01-05", [1.0]).where(F.lit(False)), path)
    assert stored(spark, path) == {("2024-01-02", 1): 1.0}


def test_history_replaced_whole_daily_batches_untouched(spark, scratch):
    path = f"{scratch}/social"
    write_snapshot(rows(spark, "2024-01-02", [1.0]), path)
    write_history(rows(spark, "backfill", [5.0, 6.0, 7.0]).drop("batch"), path)
    write_history(rows(spark, "backfill", [8.0]).drop("batch"), path)
    assert stored(spark, path) == {("2024-01-02", 1): 1.0, ("backfill", 1): 8.0}


def test_index_csv_has_header_and_order(spark, scratch):
    df = spark.createDataFrame([("b", dt.date(2024, 1, 2), 1.0), ("a", dt.date(2024, 1, 3), 2.0),
                                ("a", dt.date(2024, 1, 1), 3.0)], "panel string, date date, sentiment double")
    write_index(df, f"{scratch}/csv", "csv")
    lines = []
    for part in sorted(glob.glob(f"{scratch}/csv/part-*.csv")):
        with open(part) as fh:
            lines += fh.read().splitlines()
    assert lines[0] == "panel,date,sentiment"
    body = [line for line in lines if line != lines[0]]
    assert body == ["a,2024-01-01,3.0", "a,2024-01-03,2.0", "b,2024-01-02,1.0"]


def test_a_replaced_batch_is_read_once_and_kept_aside(spark, scratch):
    path = f"{scratch}/social"
    for value in (1.0, 2.0):
        write_snapshot(rows(spark, "2024-01-02", [value]), path)
    assert [r.social_score for r in spark.read.parquet(path).collect()] == [2.0]
    assert len(glob.glob(f"{path}/_replaced/*/batch=2024-01-02/*.parquet")) == 1


def test_the_index_runs_in_a_session_without_a_preset_folder(data_dir, scratch):
    code = ("import sys; from moodring.session import build_session; from moodring.jobs.index import sentiment_index; "
            "print('rows:', sentiment_index(build_session('local[2]'), sys.argv[1]).count())")
    env = {**os.environ, "SPARK_CONF_DIR": scratch, "PYTHONPATH": os.pathsep.join(filter(None, sys.path)), "TMPDIR": scratch}
    done = subprocess.run([sys.executable, "-c", code, str(data_dir / "sf0.001")], env=env, capture_output=True, text=True, timeout=300)
    assert "rows:" in done.stdout and "rows: 0" not in done.stdout, done.stderr[-3000:]


def test_csv_scan_goes_by_header_names_and_keeps_places_in_any_split(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    history = ["panel,date,price_index"] + [f'"a ""{i}"", b",2024-01-{i % 28 + 1:02d},{i}.5' for i in range(400)] + ["p,not a day,1", "", "p,2024-02-01,NaN"]
    with open(f"{scratch}/raw/market_backfill.csv", "w") as fh:
        fh.write("\n".join(history) + "\n")
    with open(f"{scratch}/raw/market_2024-01-02.csv", "w") as fh:
        fh.write("dollar_volume,other,crypto,total_market_cap,date\n120,x,12.0,5000,2024-01-02\n")
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lines = landed_lines(spark, f"{scratch}/raw", f"{scratch}/lines")
        assert spark.read.parquet(f"{scratch}/lines").select("split").distinct().count() > 5
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = {(r.file_name, r.line_no): r for r in scan_snapshot_csv(lines, "market").collect()}
    assert len(got) == 403
    for i in range(400):
        row = got["market_backfill.csv", i + 1]
        assert (row.panel, row.date.day, row.price_index, row.total_market_cap) == (f'a "{i}", b', i % 28 + 1, i + 0.5, None)
    assert got["market_backfill.csv", 401].date is None and got["market_backfill.csv", 402].price_index is None
    renamed = scan_snapshot_csv(lines, "market", keys=[], names={"price_index": "crypto"}).where("file_name = 'market_2024-01-02.csv'").first()
    assert (renamed.line_no, renamed.price_index, renamed.dollar_volume, renamed.total_market_cap) == (1, 12.0, 120.0, 5000.0)
