"""Streaming social-score series decoded from score-feed responses as they land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodring import DEFAULT_KEYS
from moodring.operators.precedence import keep_first
from moodring.sources.payloads import decode_score_feed, reject_reason
from moodring.streaming.ingest import land, read_landed, run_available, stream_label, stream_table

DAILY_REQUEST = "limit=7"
ENTRY_COLUMNS = ["payload_id", "panel", "run_date", "request", "landed_at", "pos", "date", "social_score"]


def decode_and_land(batch: DataFrame, batch_id: int, entries_dir: str, rejects_dir: str, stream: str = "") -> None:
    """Decode one micro-batch of responses; store valid entries and quarantine the rest."""
    batch = batch.where(F.col("source") == "score_feed").persist()
    try:
        land(decode_score_feed(batch).select(*ENTRY_COLUMNS), batch_id, entries_dir, stream=stream)
        reason = reject_reason(F.col("source"), F.col("request"), F.col("body"))
        rejects = batch.select("payload_id", "panel", "source", "run_date", reason.alias("reason"))
        land(rejects.where(F.col("reason").isNotNull()), batch_id, rejects_dir, stream=stream)
    finally:
        batch.unpersist()


def score_series(entries: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key and date the winning entry: those whose request contains the daily limit first, then the earliest request and landing."""
    ranked = entries.withColumn("history", ~F.col("request").contains(DAILY_REQUEST))
    return keep_first(ranked, [*keys, "date"], ["history", "run_date", "landed_at", "payload_id", "pos"],
                      keep=["social_score"])


def payload_stream_decode(spark: SparkSession, landing: str, schema: StructType, work_dir: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None,
                          keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Run the stream over everything landed so far and return the social-score series."""
    entries_dir, rejects_dir, checkpoint = f"{work_dir}/entries", f"{work_dir}/rejects", f"{work_dir}/checkpoint"
    label = stream_label(checkpoint)
    run_available(
        stream_table(spark, landing, schema, glob, max_files_per_trigger),
        lambda df, batch_id: decode_and_land(df, batch_id, entries_dir, rejects_dir, label),
        checkpoint,
    )
    entries = decode_score_feed(spark.createDataFrame([], schema)).select(*ENTRY_COLUMNS)
    return score_series(read_landed(spark, entries_dir, entries.schema), keys).select(*keys, "date", "social_score")
