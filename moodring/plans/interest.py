"""Search interest requested in date-range chunks: selection, stitching and seams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.operators.precedence import stitch_chunks
from moodring.operators.timeseries import trailing_range


def normalize_interest(chunks: DataFrame, keyword: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One keyword's rows under the common column name; the keyword matches exactly."""
    return chunks.where(F.col("keyword") == F.lit(keyword)).select(
        *keys, "chunk_start", "chunk_end", F.col("obs_date").alias("date"),
        F.col("interest").alias("search_interest"))


def interest_from_wide(df: DataFrame, keywords: Sequence[str], date_col: str = "date",
                       keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Long interest rows from a wide frame with one column per keyword.

    The keyword becomes part of the key, so any number of keywords is handled
    by the same jobs; an empty frame stays empty.
    """
    wide = df.select(*keys, F.to_date(F.col(date_col)).alias("date"),
                     *[F.col(k).cast("double").alias(k) for k in keywords])
    return wide.unpivot([*keys, "date"], list(keywords), "keyword", "search_interest")


def stitched_interest(chunks: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One value per key, keyword and date: the newest chunk wins even when its value is null; no rescaling."""
    rows = chunks.select(*keys, "keyword", "chunk_end", F.col("obs_date").alias("date"),
                         F.col("interest").alias("search_interest"))
    return stitch_chunks(rows, [*keys, "keyword", "date"]).select(
        *keys, "keyword", "date", "search_interest", "chunk_end")


def chunk_seams(chunks: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Stitched rows whose chunk differs from the previous date's, with both values."""
    stitched = stitched_interest(chunks, keys)
    w = Window.partitionBy(*keys, "keyword").orderBy("date")
    return (
        stitched.withColumn("prev_chunk_end", F.lag("chunk_end").over(w))
        .withColumn("prev_value", F.lag("search_interest").over(w))
        .where(F.col("prev_chunk_end").isNotNull() & (F.col("chunk_end") != F.col("prev_chunk_end")))
        .select(*keys, "keyword", "date", "chunk_end", "prev_chunk_end", "prev_value",
                F.col("search_interest").alias("value"))
    )


def interest_snapshot(chunks: DataFrame, as_of: str, days: int = 30,
                      keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The trailing dates of each key and keyword's newest request (the chunk with the latest end)."""
    newest = F.max("chunk_end").over(Window.partitionBy(*keys, "keyword"))
    rows = chunks.withColumn("newest", newest).where(F.col("chunk_end") == F.col("newest")).select(
        *keys, "keyword", F.col("obs_date").alias("date"), F.col("interest").alias("search_interest"))
    return trailing_range(rows, as_of, days)


def interest_history(chunks: DataFrame, as_of: str, days: int = 730,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Stitched history within ``days`` before ``as_of``, both ends included."""
    return trailing_range(stitched_interest(chunks, keys), as_of, days).select(
        *keys, "keyword", "date", "search_interest")
