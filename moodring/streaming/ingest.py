"""Idempotent landing of micro-batches and the generic incremental ingest."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodring.sources.replace import read_stored, replace_partitions

LANDING_BATCH = "landing_batch"


def stream_label(checkpoint: str) -> str:
    """Stable name of one stream: the same across restarts from its checkpoint, distinct between streams."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def land(df: DataFrame, batch_id: int, table_dir: str, partition_by: Sequence[str] = (), stream: str = "") -> None:
    """Write one micro-batch under its stream and batch id; a replay of the same batch replaces it.

    Several streams may feed one table, so the partition names the stream as
    well as the batch (each stream numbers its batches from 0).
    """
    labelled = df.withColumn(LANDING_BATCH, F.lit(f"{stream}-{int(batch_id):012d}"))
    if partition_by:
        labelled = labelled.hint("rebalance", *partition_by)
    replace_partitions(labelled, table_dir, [*partition_by, LANDING_BATCH])


def read_landed(spark: SparkSession, table_dir: str, schema: StructType, where: Column | None = None) -> DataFrame:
    """All landed rows, or those ``where`` partition columns fit, without the landing batch column."""
    return read_stored(spark, table_dir, schema, [LANDING_BATCH], where)


def stream_table(spark: SparkSession, directory: str, schema: StructType, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder, or over what ``glob`` matches in it.

    A match may be a file or a folder of part files.  A plain name is turned into a pattern
    (``x.parque[t]``), as a stream takes a single file only by pattern.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        pattern = glob if re.search(r"[*?\[{]", glob) else f"{glob[:-1]}[{glob[-1]}]"
        directory = f"{directory.rstrip('/')}/{pattern}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handle`` and stop; a rerun resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_incremental(spark: SparkSession, landing: str, schema: StructType, table_dir: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Add newly landed rows to the stored table, one idempotent batch per micro-batch."""
    label = stream_label(checkpoint)
    run_available(stream_table(spark, landing, schema, glob, max_files_per_trigger),
                  lambda df, batch_id: land(df, batch_id, table_dir, stream=label), checkpoint)
