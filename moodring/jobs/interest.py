"""Jobs over search interest requested in date-range chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.plans import interest as plan
from moodring.session import fresh_dir
from moodring.sources.sinks import as_snapshot_rows, read_snapshot, snapshot_schema, write_snapshot
from moodring.sources.tables import read_table

KEYS = ["panel"]
AS_OF = "2025-12-31"


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interest_chunks")


def interest_normalize(spark: SparkSession, root: str, keyword: str = "crypto") -> DataFrame:
    """One keyword's interest rows under the common column name."""
    return plan.normalize_interest(_chunks(spark, root), keyword, KEYS)


def chunk_stitch(spark: SparkSession, root: str) -> DataFrame:
    """One interest value per panel, keyword and date; the newest chunk wins."""
    return plan.stitched_interest(_chunks(spark, root), KEYS)


def chunk_seams(spark: SparkSession, root: str) -> DataFrame:
    """Level jumps where the stitched series passes from one chunk to the next."""
    return plan.chunk_seams(_chunks(spark, root), KEYS)


def _stored_by_keyword(spark: SparkSession, rows: DataFrame, batch: str, label: str) -> DataFrame:
    """Store interest rows as ``batch`` with the keyword as part of the key, and read them back."""
    keys = [*KEYS, "keyword"]
    stored_rows = as_snapshot_rows(rows, "interest", ["search_interest"], batch=batch, keys=keys)
    store = fresh_dir(spark, label)
    write_snapshot(stored_rows, store)
    stored = read_snapshot(spark, store, snapshot_schema(["search_interest"], keys))
    return stored.select("panel", "keyword", F.col("obs_date").alias("date"), "search_interest")


def interest_daily_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Trailing 31 dates of each panel keyword's newest request, stored as the as-of day's batch."""
    snap = plan.interest_snapshot(_chunks(spark, root), as_of, 30, KEYS)
    return _stored_by_keyword(spark, snap, as_of, "interest-snapshot")


def interest_history_backfill(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 730) -> DataFrame:
    """Stitched interest history within two years of ``as_of``, stored as the history batch."""
    hist = plan.interest_history(_chunks(spark, root), as_of, days, KEYS)
    return _stored_by_keyword(spark, hist, "backfill", "interest-history")
