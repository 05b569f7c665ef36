"""Streams: arrival order and batching never change the stored result; restarts neither lose nor double rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodring.jobs import streams
from moodring.operators.precedence import keep_first
from moodring.plans.snapshots import listing_totals
from moodring.sources.tables import snapshot_rows
from moodring.streaming.ingest import ingest_incremental, land, read_landed
from moodring.streaming.listings import listing_stream_snapshot
from moodring.streaming.payloads import payload_stream_decode, score_series
from moodring.sources.payloads import decode_score_feed
from tests.compare import assert_same_rows


def land_in_pieces(df, folder, pieces, seed=7):
    """Write a table as ``pieces`` parquet files in a shuffled order of rows."""
    shuffled = df.orderBy(F.rand(seed)).repartition(pieces)
    shuffled.write.mode("overwrite").parquet(folder)


def social_by_precedence(rows):
    picked = snapshot_rows(rows, "social", ["social_score"])
    return keep_first(picked, ["panel", "date"], ["file_name", "line_no"], keep=["social_score", "file_name"])


def test_ingest_in_any_order_equals_batch_and_resumes(spark, data_dir, scratch):
    table = spark.read.parquet(str(data_dir / "odd" / "social_files.parquet"))
    schema = table.schema
    landing = f"{scratch}/landing"
    # First half lands, the stream runs, then the rest (history file included) lands late.
    early = table.where(F.col("file_name") != "social_backfill.csv").where(F.col("line_no") <= 3)
    land_in_pieces(early, f"{landing}/part1", 4)
    ingest_incremental(spark, f"{landing}/part1", schema, f"{scratch}/stored", f"{scratch}/ck1",
                       max_files_per_trigger=1)
    ingest_incremental(spark, f"{landing}/part1", schema, f"{scratch}/stored", f"{scratch}/ck1",
                       max_files_per_trigger=1)
    assert read_landed(spark, f"{scratch}/stored", schema).count() == early.count()
    late = table.subtract(early)
    land_in_pieces(late, f"{landing}/part2", 5)
    ingest_incremental(spark, f"{landing}/part2", schema, f"{scratch}/stored", f"{scratch}/ck2",
                       max_files_per_trigger=2)
    stored = read_landed(spark, f"{scratch}/stored", schema)
    assert stored.count() == table.count()
    assert_same_rows(social_by_precedence(table).toPandas(), social_by_precedence(stored).toPandas())


def test_listing_stream_updates_days_with_late_rows(spark, data_dir, scratch):
    table = spark.read.parquet(str(data_dir / "sf0.001" / "coin_listings.parquet"))
    landing = f"{scratch}/landing"
    land_in_pieces(table, landing, 6)
    got = listing_stream_snapshot(spark, landing, table.schema, f"{scratch}/work", max_files_per_trigger=1)
    expected = listing_totals(table).select("panel", "run_date", "price_index", "total_market_cap", "total_volume")
    assert_same_rows(expected.toPandas(), got.toPandas())


def test_payload_stream_equals_batch_decode(spark, data_dir, scratch):
    table = spark.read.parquet(str(data_dir / "odd" / "feed_payloads.parquet"))
    landing = f"{scratch}/landing"
    land_in_pieces(table, landing, 5)
    got = payload_stream_decode(spark, landing, table.schema, f"{scratch}/work", max_files_per_trigger=1)
    expected = score_series(decode_score_feed(table)).select("panel", "date", "social_score")
    assert_same_rows(expected.toPandas(), got.toPandas())


def test_a_replayed_micro_batch_replaces_itself(spark, scratch):
    schema = spark.createDataFrame([(1,)], "x int").schema
    for value in (1, 2):
        land(spark.createDataFrame([(value,)], schema), 0, scratch, stream="a")
    land(spark.createDataFrame([(3,)], schema), 0, scratch, stream="b")
    assert sorted(r.x for r in read_landed(spark, scratch, schema).collect()) == [2, 3]


def test_stream_jobs_resume_from_their_store(spark, data_dir, scratch):
    """Some files land and the job stops; the rest land and it goes on from the same store."""
    jobs = {"social_files": streams.snapshot_stream_ingest, "coin_listings": streams.listing_stream_snapshot,
            "feed_payloads": streams.payload_stream_decode}
    for name, job in jobs.items():
        table = spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
        early, late = table.randomSplit([0.5, 0.5], seed=3)
        early.repartition(2).write.parquet(f"{scratch}/in/{name}.parquet")
        job(spark, f"{scratch}/in", store=f"{scratch}/{name}").count()
        late.repartition(2).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        resumed = job(spark, f"{scratch}/in", store=f"{scratch}/{name}")
        assert_same_rows(job(spark, str(data_dir / "sf0.001")).toPandas(), resumed.toPandas())


def test_payload_stream_without_a_score_feed_has_no_rows(spark, data_dir, scratch):
    table = spark.read.parquet(str(data_dir / "odd" / "feed_payloads.parquet"))
    table.where("source = 'global'").write.parquet(f"{scratch}/feed_payloads.parquet")
    assert streams.payload_stream_decode(spark, scratch).count() == 0
