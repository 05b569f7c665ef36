"""Audits of the stored snapshots: conflicts, coverage, staleness, rejects and a long view."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.functions import nan_to_null
from moodring.operators.sets import union_batches
from moodring.sources.tables import SNAPSHOT_VALUES, snapshot_rows


def batch_conflicts(files: DataFrame, value: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Dates on which overlapping files carry at least two distinct values, with the precedence winner."""
    rows = snapshot_rows(files, "social", [value], keys)
    winner = F.min(F.struct("file_name", "line_no", value))[value]
    return (
        rows.groupBy(*keys, "date")
        .agg(
            F.count(value).alias("n_rows"),
            F.count_distinct(value).alias("n_values"),
            F.min(value).alias("min_score"),
            F.max(value).alias("max_score"),
            winner.alias("winner_score"),
        )
        .where(F.col("n_values") >= 2)
    )


def source_coverage(aligned: DataFrame, metrics: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key and metric: spine dates and those without a value (zero-filled in the index)."""
    counts = aligned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("spine_dates"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in metrics],
    )
    return counts.unpivot([*keys, "spine_dates"], list(metrics), "metric", "missing_dates").select(
        *keys, "metric", "spine_dates", "missing_dates")


def stale_fill_runs(spine: DataFrame, value: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Last date with a value, spine dates after it, and the longest run of spine rows without one."""
    w = Window.partitionBy(*keys).orderBy("date")
    has = F.col(value).isNotNull()
    marked = spine.withColumn("island", F.count(F.when(has, 1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    gaps = (
        marked.where(~has).groupBy(*keys, "island").agg(F.count(F.lit(1)).alias("gap"))
        .groupBy(*keys).agg(F.max("gap").alias("longest_gap"))
    )
    last = marked.groupBy(*keys).agg(F.max(F.when(has, F.col("date"))).alias("last_interest_date"))
    stale = (
        marked.join(last, list(keys))
        .groupBy(*keys, "last_interest_date")
        .agg(F.count_if(F.col("last_interest_date").isNull() | (F.col("date") > F.col("last_interest_date")))
             .alias("stale_dates"))
    )
    return stale.join(gaps, list(keys), "left").select(
        *keys, "last_interest_date", "stale_dates",
        F.coalesce(F.col("longest_gap"), F.lit(0)).cast("long").alias("longest_gap"))


def snapshot_rejects(tables: Mapping[str, DataFrame], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows that cannot enter a series: no readable date, or a value that is NaN."""
    parts = []
    for source, files in tables.items():
        values = SNAPSHOT_VALUES[source]
        nan = F.lit(False)
        for v in values:
            nan = nan | F.coalesce(F.isnan(v), F.lit(False))
        reason = F.when(F.col("obs_date").isNull(), F.lit("no_date")).when(nan, F.lit("not_a_number"))
        parts.append(files.select(F.lit(source).alias("source"), *keys, "file_name", "line_no",
                                  reason.alias("reason")).where(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_union(tables: Mapping[str, DataFrame], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """All snapshot sources as one long table of metric values, matched by column name."""
    parts = []
    for source, files in tables.items():
        values = SNAPSHOT_VALUES[source]
        rows = files.where(F.col("obs_date").isNotNull()).select(
            *keys, F.lit(source).alias("source"), "file_name", "line_no",
            F.col("obs_date").alias("date"), *[nan_to_null(v).alias(v) for v in values])
        parts.append(rows.unpivot([*keys, "source", "file_name", "line_no", "date"], values, "metric", "value"))
    return union_batches(*parts)
