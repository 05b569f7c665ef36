"""Streaming daily market totals from listing rows as they land."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodring import DEFAULT_KEYS
from moodring.plans.snapshots import listing_totals
from moodring.sources.replace import read_stored, replace_partitions
from moodring.streaming.ingest import land, read_landed, run_available, stream_label, stream_table

RESULT_COLUMNS = ["run_date", "price_index", "total_market_cap", "total_volume"]


def refresh_touched_days(spark: SparkSession, batch: DataFrame, batch_id: int, landed_dir: str,
                         result_dir: str, schema: StructType, keys: Sequence[str] = DEFAULT_KEYS,
                         stream: str = "") -> None:
    """Land one micro-batch, then recompute and replace the days it touched.

    Only the touched run dates are re-read and only their results are
    replaced, so a late fetch updates its day while every other day
    stays as it was.  The touched dates (at most one per calendar day) are
    brought to the driver so the read prunes the landed table's run-date
    partitions; each micro-batch then costs its own days, not the stream's
    whole history.
    """
    batch = batch.persist()
    try:
        land(batch, batch_id, landed_dir, partition_by=["run_date"], stream=stream)
        touched = [r.run_date for r in batch.select("run_date").distinct().collect()]
        if not touched:
            return
        rows = read_landed(spark, landed_dir, schema, F.col("run_date").isin(touched))
        totals = listing_totals(rows, keys=keys).select(*keys, *RESULT_COLUMNS)
        replace_partitions(totals.hint("rebalance", "run_date"), result_dir, ["run_date"])
    finally:
        batch.unpersist()


def listing_stream_snapshot(spark: SparkSession, landing: str, schema: StructType, work_dir: str,
                            glob: str | None = None, max_files_per_trigger: int | None = None,
                            keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Run the stream over everything landed so far and return the stored daily totals."""
    landed_dir, result_dir, checkpoint = f"{work_dir}/landed", f"{work_dir}/daily_totals", f"{work_dir}/checkpoint"
    label = stream_label(checkpoint)
    run_available(
        stream_table(spark, landing, schema, glob, max_files_per_trigger),
        lambda df, batch_id: refresh_touched_days(spark, df, batch_id, landed_dir, result_dir, schema, keys, label),
        checkpoint,
    )
    result = listing_totals(spark.createDataFrame([], schema), keys=keys).select(*keys, *RESULT_COLUMNS)
    return read_stored(spark, result_dir, result.schema, ["run_date"])
