"""Jobs decoding the landed history responses into history batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.plans import history as plan
from moodring.plans.refresh import read_store, replace_batches
from moodring.session import fresh_dir
from moodring.sources.sinks import HISTORY_BATCH, as_snapshot_rows
from moodring.sources.tables import SNAPSHOT_VALUES, read_table

KEYS = ["panel"]


def _stored_history(spark: SparkSession, series: DataFrame, source: str, values: list[str], store: str | None) -> DataFrame:
    """Replace the history of the panels in ``series``; other panels' history in ``store`` stays."""
    whole = series.select(*series.columns, *(F.lit(None).cast("double").alias(v) for v in SNAPSHOT_VALUES[source] if v not in values))
    store = store or fresh_dir(spark, f"{source}-history")
    replace_batches(spark, as_snapshot_rows(whole, source, SNAPSHOT_VALUES[source], batch=HISTORY_BATCH, keys=KEYS), store, source, KEYS)
    stored = read_store(spark, store, source, KEYS).where(F.col("batch") == HISTORY_BATCH)
    return stored.select("panel", F.col("obs_date").alias("date"), *values)


def market_history_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily price and volume history from each panel's newest market chart, stored as history."""
    series = plan.market_history(read_table(spark, root, "feed_payloads"), KEYS)
    return _stored_history(spark, series, "market", ["price_index", "dollar_volume"], store)


def onchain_history_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Two-year address and value history matched by day, stored as history."""
    series = plan.onchain_history(read_table(spark, root, "feed_payloads"), keys=KEYS)
    return _stored_history(spark, series, "onchain", ["active_addresses", "chain_usd"], store)


def social_history_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Two-year daily score history from the long score feed, stored as history."""
    series = plan.social_history(read_table(spark, root, "feed_payloads"), keys=KEYS)
    return _stored_history(spark, series, "social", ["social_score"], store)
