"""Jobs decoding landed feed responses, their daily snapshots and the quarantine list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.plans import snapshots
from moodring.session import fresh_dir
from moodring.sources import payloads as decoders
from moodring.sources.sinks import as_snapshot_rows, read_snapshot, snapshot_schema, write_snapshot
from moodring.sources.tables import read_table

KEYS = ["panel"]


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def _store(spark: SparkSession, rows: DataFrame, source: str, values: list[str], label: str,
           payloads: DataFrame | None = None, feeds: tuple[str, ...] = ()) -> DataFrame:
    """Write snapshot rows as batches to a fresh table and read them back.

    With ``payloads``, the responses of ``feeds`` that could not be decoded are
    written beside the table as ``rejects``, one batch per run date.
    """
    store = fresh_dir(spark, label)
    write_snapshot(rows, f"{store}/snapshots")
    if payloads is not None:
        quarantine(payloads, feeds, f"{store}/rejects")
    return read_snapshot(spark, f"{store}/snapshots", snapshot_schema(values, KEYS))


def quarantine(payloads: DataFrame, feeds: tuple[str, ...], path: str) -> None:
    """Store the rejected responses of ``feeds`` with their reason in a new folder, one batch per run date."""
    rejects = decoders.payload_rejects(payloads.where(F.col("source").isin(*feeds)))
    (rejects.withColumn("batch", F.date_format("run_date", "yyyy-MM-dd"))
     .write.partitionBy("batch").parquet(path))


def listing_decode(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed coin of every valid listing page."""
    return decoders.decode_market_listing(_payloads(spark, root))


def global_volume_decode(spark: SparkSession, root: str) -> DataFrame:
    """Global 24h USD volume of every global-totals response."""
    return decoders.decode_global_volume(_payloads(spark, root)).select(
        "payload_id", "panel", "run_date", "volume_usd")


def market_chart_decode(spark: SparkSession, root: str) -> DataFrame:
    """Price and volume chart points paired on the exact millisecond."""
    return decoders.decode_market_chart(_payloads(spark, root))


def chart_points_decode(spark: SparkSession, root: str) -> DataFrame:
    """Dated points of every on-chain chart response."""
    return decoders.decode_chart_points(_payloads(spark, root)).select(
        "payload_id", "panel", "source", "pos", "date", "value")


def latest_chart_value(spark: SparkSession, root: str) -> DataFrame:
    """Last point of every short address chart.

    The rejected responses are listed by ``payload_rejects``.
    """
    return decoders.latest_chart_point(_payloads(spark, root)).select("payload_id", "panel", "run_date", "value")


def stats_value_decode(spark: SparkSession, root: str) -> DataFrame:
    """Estimated transaction value of every valid stats response.

    The rejected responses are listed by ``payload_rejects``.
    """
    return decoders.decode_stats_value(_payloads(spark, root)).select("payload_id", "panel", "run_date", "value")


def score_feed_decode(spark: SparkSession, root: str) -> DataFrame:
    """Dated scores of every valid score-feed response.

    The rejected responses are listed by ``payload_rejects``.
    """
    return decoders.decode_score_feed(_payloads(spark, root)).select(
        "payload_id", "panel", "pos", "date", "social_score")


def embedded_series_extract(spark: SparkSession, root: str) -> DataFrame:
    """Dated counts of the first chart embedded in every chatter page."""
    return decoders.extract_embedded_series(_payloads(spark, root)).select(
        "payload_id", "panel", "pos", "date", "value")


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that cannot be decoded, with the reason."""
    return decoders.payload_rejects(_payloads(spark, root))


def listing_payload_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily market snapshot straight from listing pages, stored as one batch per day."""
    values = ["price_index", "dollar_volume", "total_market_cap"]
    payloads = _payloads(spark, root)
    snap = snapshots.listing_payload_snapshot(payloads, keys=KEYS)
    stored = _store(spark, as_snapshot_rows(snap, "market", values, run_date="date", keys=KEYS),
                    "market", values, "market-payload-snapshot", payloads, ("markets", "global"))
    return stored.select("panel", F.col("obs_date").alias("date"), *values)


def onchain_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily on-chain snapshot stamped with the run date, stored as one batch per day."""
    values = ["active_addresses", "chain_usd"]
    payloads = _payloads(spark, root)
    snap = snapshots.onchain_snapshot(payloads, keys=KEYS)
    stored = _store(spark, as_snapshot_rows(snap, "onchain", values, run_date="date", keys=KEYS),
                    "onchain", values, "onchain-snapshot", payloads, ("address_chart", "stats"))
    return stored.select("panel", F.col("obs_date").alias("date"), *values)


def social_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The seven latest daily scores returned on each run date, stored newest first per batch."""
    payloads = _payloads(spark, root)
    snap = snapshots.score_snapshot(payloads, keys=KEYS)
    rows = as_snapshot_rows(snap, "social", ["social_score"], line_order=[F.col("date").desc()], keys=KEYS)
    stored = _store(spark, rows, "social", ["social_score"], "social-snapshot", payloads, ("score_feed",))
    return stored.select("panel", F.to_date("batch").alias("run_date"), F.col("obs_date").alias("date"),
                         "social_score")


def social_scraped_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The last 30 scraped daily counts of each run date's chatter page, stored per batch."""
    payloads = _payloads(spark, root)
    snap = snapshots.scraped_snapshot(payloads, keys=KEYS)
    rows = as_snapshot_rows(snap, "social", ["social_score"], line_order=[F.col("date").desc()], keys=KEYS)
    stored = _store(spark, rows, "social", ["social_score"], "social-scraped-snapshot", payloads,
                    ("chatter_page",))
    return stored.select("panel", F.to_date("batch").alias("run_date"), F.col("obs_date").alias("date"),
                         "social_score")


def rejects_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Feed health: quarantined responses per panel, source, run date and reason."""
    rejects = decoders.payload_rejects(_payloads(spark, root))
    return rejects.groupBy("panel", "source", "run_date", "reason").agg(F.count(F.lit(1)).alias("n_payloads"))
