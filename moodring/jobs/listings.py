"""Jobs over landed listing rows and the daily market snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.operators.listings import latest_listing_rows, top_n_by_weight
from moodring.plans.snapshots import listing_totals, market_snapshot
from moodring.session import fresh_dir
from moodring.sources.sinks import as_snapshot_rows, read_snapshot, snapshot_schema, write_snapshot
from moodring.sources.tables import read_table

KEYS = ["panel"]
MARKET_VALUES = ["price_index", "dollar_volume", "total_market_cap"]


def listing_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows with exact repeats collapsed and re-fetched slots at their latest fetch."""
    rows = latest_listing_rows(read_table(spark, root, "coin_listings"), KEYS)
    return rows.select("panel", "run_date", "page", "pos", "coin_id", "symbol", "market_cap",
                       "current_price", "total_volume", "fetched_at")


def top_n_by_cap(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` coins with a market cap per panel and day, in the feed's order."""
    rows = latest_listing_rows(read_table(spark, root, "coin_listings"), KEYS)
    return top_n_by_weight(rows, n, keys=KEYS).select(
        "panel", "run_date", F.col("rank").cast("int").alias("rank"), "coin_id", "market_cap",
        "current_price", "total_volume")


def market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total cap, summed volume and coin count of each day's top 100."""
    return listing_totals(read_table(spark, root, "coin_listings"), keys=KEYS).select(
        "panel", "run_date", "total_market_cap", "total_volume", "n_coins")


def cap_weighted_index(spark: SparkSession, root: str) -> DataFrame:
    """Cap-weighted mean price of each day's top 100."""
    return listing_totals(read_table(spark, root, "coin_listings"), keys=KEYS).select(
        "panel", "run_date", "price_index")


def store_market_snapshot(spark: SparkSession, snapshot: DataFrame, store: str) -> DataFrame:
    """Write each day's market row as that day's batch and read the stored batches back."""
    write_snapshot(as_snapshot_rows(snapshot, "market", MARKET_VALUES, run_date="date", keys=KEYS), store)
    stored = read_snapshot(spark, store, snapshot_schema(MARKET_VALUES, KEYS))
    return stored.select("panel", F.col("obs_date").alias("date"), "price_index", "dollar_volume",
                         "total_market_cap")


def market_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily market snapshot from listings and the global volume, stored as one batch per day."""
    snapshot = market_snapshot(read_table(spark, root, "coin_listings"),
                               read_table(spark, root, "feed_payloads"), keys=KEYS)
    return store_market_snapshot(spark, snapshot, fresh_dir(spark, "market-snapshot"))
