"""Streaming jobs over the stored tables, read as file streams of their folder.

``store`` keeps a stream's progress and results between runs, so the next run only reads
what has landed since.  Use one folder for each job; by default a run has its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.operators.precedence import keep_first
from moodring.session import fresh_dir
from moodring.sources.tables import snapshot_rows
from moodring.streaming import listings as listing_stream
from moodring.streaming import payloads as payload_stream
from moodring.streaming.ingest import ingest_incremental, read_landed

KEYS = ["panel"]


def _schema(spark: SparkSession, root: str, name: str):
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema


def snapshot_stream_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Ingest landed social snapshot rows as a stream; read the stored rows by precedence."""
    work = store or fresh_dir(spark, "social-ingest")
    schema = _schema(spark, root, "social_files")
    ingest_incremental(spark, root, schema, f"{work}/stored", f"{work}/checkpoint", glob="social_files.parquet")
    rows = snapshot_rows(read_landed(spark, f"{work}/stored", schema), "social", ["social_score"], KEYS)
    return keep_first(rows, [*KEYS, "date"], ["file_name", "line_no"], keep=["social_score", "file_name"])


def listing_stream_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily market totals maintained from listing rows as they land."""
    return listing_stream.listing_stream_snapshot(
        spark, root, _schema(spark, root, "coin_listings"), store or fresh_dir(spark, "listing-stream"),
        glob="coin_listings.parquet", keys=KEYS)


def payload_stream_decode(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Social-score series decoded from score-feed responses as they land."""
    return payload_stream.payload_stream_decode(
        spark, root, _schema(spark, root, "feed_payloads"), store or fresh_dir(spark, "payload-stream"),
        glob="feed_payloads.parquet", keys=KEYS).select("panel", "date", F.col("social_score"))
