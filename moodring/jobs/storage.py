"""Jobs that store snapshots, publish the index and run the entry points end to end.

Each run writes under ``store``, or without one under a fresh folder of the session's
shared root (``spark.checkpoint.dir``), and returns what it reads back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions import nan_to_null
from moodring.operators.sets import union_batches
from moodring.plans import refresh
from moodring.plans.index import sentiment_index
from moodring.session import fresh_dir
from moodring.sources.replace import replace_tables
from moodring.sources.sinks import read_snapshot, snapshot_schema, write_history, write_index, write_snapshot
from moodring.sources.tables import SNAPSHOT_TABLES, batch_of, landed_lines, read_table, scan_snapshot_csv

KEYS = ["panel"]
LAST_DAY = "2025-12-31"


def _landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {source: read_table(spark, root, name) for source, name in SNAPSHOT_TABLES.items()}


def csv_snapshot_scan(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All dated rows of the CSV snapshot and history files in folder ``root``, each with its place in its file.

    Rows without a readable date are written to ``rejects`` in the store.
    """
    store = store or fresh_dir(spark, "csv-scan")
    lines = landed_lines(spark, root, f"{store}/lines")
    rows = union_batches(*(scan_snapshot_csv(lines, source, KEYS) for source in SNAPSHOT_TABLES))
    replace_tables({f"{store}/rejects": rows.where(F.col("date").isNull())})
    return rows.where(F.col("date").isNotNull())


def snapshot_write(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store social snapshot rows with one replaceable batch per landed file and read them back."""
    rows = read_table(spark, root, "social_files").where(F.col("obs_date").isNotNull())
    store = store or fresh_dir(spark, "social-snapshots")
    write_snapshot(rows.withColumn("batch", batch_of("file_name", "social")), store)
    stored = read_snapshot(spark, store, snapshot_schema(["social_score"], KEYS))
    return stored.select("panel", "batch", "line_no", F.col("obs_date").alias("date"),
                         nan_to_null("social_score").alias("social_score"))


def history_write(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the on-chain daily batches, then replace the history batch with the backfill file's rows."""
    files = read_table(spark, root, "onchain_files").where(F.col("obs_date").isNotNull())
    store = store or fresh_dir(spark, "onchain-snapshots")
    daily = files.where(F.col("file_name") != "onchain_backfill.csv")
    write_snapshot(daily.withColumn("batch", batch_of("file_name", "onchain")), store)
    write_history(files.where(F.col("file_name") == "onchain_backfill.csv"), store)
    stored = read_snapshot(spark, store, snapshot_schema(["active_addresses", "chain_usd"], KEYS))
    return stored.where(F.col("batch") == "backfill").select(
        "panel", "line_no", F.col("obs_date").alias("date"),
        nan_to_null("active_addresses").alias("active_addresses"), nan_to_null("chain_usd").alias("chain_usd"))


def index_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish the index as Parquet and as a CSV folder with header, ordered by panel and date."""
    t = _landed(spark, root)
    index = sentiment_index(t["market"], t["onchain"], t["interest"], t["social"], KEYS)
    out = fresh_dir(spark, "index")
    write_index(index, f"{out}/parquet", "parquet", KEYS)
    write_index(spark.read.parquet(f"{out}/parquet"), f"{out}/csv", "csv", KEYS)
    return spark.read.parquet(f"{out}/parquet")


def index_build(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read every stored snapshot and history batch, publish the index and its diagnostics."""
    return refresh.build_and_publish(spark, _landed(spark, root), store or fresh_dir(spark, "warehouse"), KEYS)


def daily_refresh(spark: SparkSession, root: str, day: str = LAST_DAY, store: str | None = None) -> DataFrame:
    """Rebuild the batches that the day's landings touch, quarantine bad payloads, rebuild the index.

    ``store`` is the folder that keeps batches from day to day; by default a run has its own.
    """
    return refresh.daily_refresh(
        spark, _landed(spark, root), read_table(spark, root, "coin_listings"), read_table(spark, root, "feed_payloads"),
        read_table(spark, root, "interest_chunks"), day, store or fresh_dir(spark, "warehouse"), KEYS)


def history_backfill(spark: SparkSession, root: str, as_of: str = LAST_DAY, store: str | None = None) -> DataFrame:
    """Decode the four histories and replace each source's history batch."""
    return refresh.history_backfill(spark, read_table(spark, root, "feed_payloads"), read_table(spark, root, "interest_chunks"),
                                    as_of, store or fresh_dir(spark, "warehouse"), KEYS)


def index_from_feeds(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Reprocess everything that has landed into one store, and build the index from it alone."""
    return refresh.replay_archive(spark, read_table(spark, root, "coin_listings"), read_table(spark, root, "feed_payloads"),
                                  read_table(spark, root, "interest_chunks"), store or fresh_dir(spark, "warehouse"), KEYS)


def index_vintages(spark: SparkSession, root: str) -> DataFrame:
    """The index as of every run date, from only the batches stored by then."""
    return refresh.index_vintages(spark, _landed(spark, root), KEYS)


def index_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per panel and run date, how far the new day's index revises the previous day's on shared dates."""
    return refresh.index_revisions(refresh.index_vintages(spark, _landed(spark, root), KEYS), KEYS)
