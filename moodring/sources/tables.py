"""Readers of the stored input tables and of landed snapshot CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.functions import nan_to_null

# Value columns of each snapshot source, in the order the files carry them.
SNAPSHOT_VALUES = {
    "market": ["price_index", "dollar_volume", "total_market_cap"],
    "onchain": ["active_addresses", "chain_usd"],
    "interest": ["search_interest"],
    "social": ["social_score"],
}

SNAPSHOT_TABLES = {source: f"{source}_files" for source in SNAPSHOT_VALUES}

_FILE_COLUMNS = "panel string, file_name string, line_no int, obs_date date"

# Declared schemas of the input tables.  Declaring them spares a schema
# inference job per read and pins the types the jobs rely on.
TABLE_SCHEMAS = {
    "coin_listings": ("panel string, run_date date, page int, pos int, coin_id string, symbol string, "
                      "market_cap double, current_price double, total_volume double, fetched_at timestamp"),
    "feed_payloads": ("payload_id bigint, panel string, source string, run_date date, page int, request string, "
                      "landed_at timestamp, body string"),
    "interest_chunks": ("panel string, keyword string, chunk_start date, chunk_end date, obs_date date, "
                        "interest double, is_partial boolean"),
    **{
        table: _FILE_COLUMNS + "".join(f", {v} double" for v in SNAPSHOT_VALUES[source])
        for source, table in SNAPSHOT_TABLES.items()
    },
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def batch_of(file_name: str, source: str):
    """Batch label of a snapshot file: its run date text, or ``backfill`` for the history file."""
    return F.regexp_replace(F.regexp_replace(F.col(file_name), f"^{source}_", ""), r"\.csv$", "")


def snapshot_rows(files: DataFrame, source: str, values: Sequence[str] | None = None,
                  keys: Sequence[str] = ("panel",)) -> DataFrame:
    """Rows of one source's snapshot files that can enter a series.

    Drops rows without a readable date, renames ``obs_date`` to ``date`` and
    turns NaN into null.  ``values`` prunes the value columns read.
    """
    values = list(values if values is not None else SNAPSHOT_VALUES[source])
    return files.where(F.col("obs_date").isNotNull()).select(
        *keys, "file_name", "line_no", F.col("obs_date").alias("date"),
        *[nan_to_null(v).alias(v) for v in values],
    )


def scan_snapshot_csv(lines: DataFrame, source: str, keys: Sequence[str] = ("panel",), names: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of one source's CSV files, from :func:`landed_lines`, with their place in the file.

    Cells belong to columns by the file's own header, so files may order their columns
    differently, lack some or have others.  ``names`` gives the header's name of a column where
    it is not ours, such as ``{"price_index": "crypto_index"}``.  Returns ``source, file_name, line_no`` (from 1,
    the header not counted), ``keys``, ``date`` and the source's measures; an unreadable date
    or number, NaN and an empty cell are null.
    """
    values = SNAPSHOT_VALUES[source]
    lines = lines.where(F.col("file_name").startswith(f"{source}_"))
    commas = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit("")))
    width = (lines.where("place = 0").agg(F.max(commas)).first()[0] or 0) + 1  # at least as many as any file has columns
    cells = F.array(*(F.col(f"cells.c{i}") for i in range(width)))
    parsed = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)), {"mode": "PERMISSIVE", "escape": '"'})
    rows = lines.withColumn("cells", parsed).select("file_name", "place", cells.alias("cells"))
    headers = rows.where("place = 0").select("file_name", F.col("cells").alias("header"))
    cell = lambda name: F.get("cells", F.array_position("header", F.lit((names or {}).get(name, name))).cast("int") - 1)
    return rows.where("place > 0").join(headers, "file_name").select(
        F.lit(source).alias("source"), "file_name", F.col("place").alias("line_no"), *(cell(k).alias(k) for k in keys),
        F.try_to_date(cell("date"), "yyyy-MM-dd").alias("date"), *(nan_to_null(cell(v).try_cast("double")).alias(v) for v in values))


def landed_lines(spark: SparkSession, directory: str, store: str) -> DataFrame:
    """Every line of a folder's CSV files with its ``place`` in the file, the header being 0.

    Large files are read in splits by many tasks.  A line's place is its place within the split
    plus the lines of the splits before it, so it does not depend on how files are divided.
    Empty lines do not count, and a quoted cell must not hold a line end.

    The lines are written once to the new folder ``store``: counting and numbering then see the
    same splits, and the files are read once for all sources.
    """
    (spark.read.text(f"{directory.rstrip('/')}/*.csv")
     .select("value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"))
     .where("length(value) > 0").withColumn("id", F.monotonically_increasing_id()).write.parquet(store))
    lines = spark.read.parquet(store)
    splits = lines.groupBy("file_name", "split").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file_name", "split", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(splits, ["file_name", "split"]).select("file_name", (F.col("id") + F.col("shift")).alias("place"), "value")
