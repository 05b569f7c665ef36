"""Pairing of series on an exact instant or day, and a renaming projection.

Catalyst and AQE choose broadcast or sort-merge joins from the measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns only, renamed from key to value."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def pair_on_timestamp(points: DataFrame, ts: str, keys: Sequence[str] = DEFAULT_KEYS, series: str = "series",
                      pos: str = "pos", value: str = "value", out: str = "paired") -> DataFrame:
    """Points of series 1 with the value of the first point of series 0 at exactly the same instant.

    Both series come in one table, so their source is read once.  Points without a partner are dropped.
    """
    same = Window.partitionBy(*keys, ts).orderBy(series, pos)
    first = F.first(F.struct(F.col(series).alias("of"), F.col(value).alias("value"))).over(same)
    return (points.withColumn("_first", first).where((F.col(series) == 1) & (F.col("_first.of") == 0))
            .withColumn(out, F.col("_first.value")).drop("_first", series))


def pair_on_date(a: DataFrame, b: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, date: str = "date") -> DataFrame:
    """Inner-join two daily series (each one row per key and date); a day missing on either side is lost."""
    return a.join(b, [*keys, date], "inner")


def override_metric(df: DataFrame, other: DataFrame, col: str, keys: Sequence[str] = DEFAULT_KEYS,
                    date: str = "date") -> DataFrame:
    """Replace ``col`` with the other source's figure; rows without that figure are dropped (not coalesced)."""
    return df.drop(col).join(other.select(*keys, date, col), [*keys, date], "inner")
