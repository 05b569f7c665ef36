"""Snapshot and index sinks.

A snapshot table is one folder per source, partitioned by ``batch`` (the run
date text, or ``backfill`` for history).  A batch holds every panel's rows of
that day, as a daily job writes them, so a year of batches is a few hundred
folders however many panels there are.  Writing a batch again replaces it;
other batches are untouched, and an empty write changes nothing.  Readers apply precedence on read, so batches
can arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodring import DEFAULT_KEYS
from moodring.sources.replace import read_stored, replace_partitions, replace_tables

HISTORY_BATCH = "backfill"


def write_snapshot(df: DataFrame, table_dir: str, batch_col: str = "batch") -> None:
    """Store rows as batches; every batch present in ``df`` is replaced whole, others stay.

    Rows are rebalanced by batch: small batches get one file each, and a large one is split
    over as many tasks as its size asks for.
    """
    replace_partitions(df.hint("rebalance", batch_col), table_dir, [batch_col])


def write_history(df: DataFrame, table_dir: str) -> None:
    """Replace the history batch with ``df`` (all panels' history rows)."""
    write_snapshot(df.withColumn("batch", F.lit(HISTORY_BATCH)), table_dir)


def read_snapshot(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All stored batches, with a declared schema; no rows if nothing was stored yet."""
    return read_stored(spark, table_dir, StructType.fromDDL(schema), ["batch"])


def write_index(df: DataFrame, path: str, fmt: str = "parquet", keys: Sequence[str] = DEFAULT_KEYS) -> None:
    """Write the index in place of an earlier one, ordered by key and date; CSV gets a header."""
    replace_tables({path: df.orderBy(*keys, "date")}, fmt)


def snapshot_schema(values: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> str:
    """Declared schema of a stored snapshot table of one source."""
    cols = [f"{k} string" for k in keys] + ["batch string", "file_name string", "line_no int", "obs_date date"]
    return ", ".join(cols + [f"{v} double" for v in values])


def as_snapshot_rows(df: DataFrame, source: str, values: Sequence[str], batch: str | None = None,
                     run_date: str = "run_date", date: str = "date", line_order=None,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Shape decoded observations as stored snapshot rows.

    The batch is the run date text (or the fixed ``batch``, such as
    ``backfill``); ``file_name`` is ``<source>_<batch>.csv`` so file
    precedence applies on read; ``line_no`` numbers a key's rows within the
    batch by ``line_order`` (default: date ascending).
    """
    batch_col = F.lit(batch) if batch is not None else F.date_format(F.col(run_date), "yyyy-MM-dd")
    shaped = df.withColumn("batch", batch_col)
    order = line_order if line_order is not None else [F.col(date).asc()]
    w = Window.partitionBy(*keys, "batch").orderBy(*order)
    return shaped.select(
        *keys, "batch",
        F.concat(F.lit(f"{source}_"), F.col("batch"), F.lit(".csv")).alias("file_name"),
        F.row_number().over(w).cast("int").alias("line_no"),
        F.col(date).alias("obs_date"),
        *[F.col(v).cast("double").alias(v) for v in values],
    )
