"""Comparing successive listings of a panel coin by coin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS


def with_neighbours(days: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, day: str = "run_date") -> DataFrame:
    """Distinct days of each key with the ones before and after, whatever the gap."""
    order = Window.partitionBy(*keys).orderBy(day)  # one row a day
    return days.select(*keys, day).distinct().select(*keys, day, F.lag(day).over(order).alias("previous"), F.lead(day).over(order).alias("next"))


def successive(parts: DataFrame, item: str, values: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS, day: str = "run_date") -> DataFrame:
    """Each item of a listing beside its own values in the listing before.

    One row per key, day that has an earlier listing, and item in either of the two: ``now`` and
    ``before`` are structs of ``values``, null where the item is absent.  Every row is sent to
    its own day and to the next one and met there by grouping, so no listing is joined with
    another and a panel with most rows is spread over its days and items.
    """
    days = with_neighbours(parts, keys, day)
    row, none = F.struct(*values), F.lit(None)
    seen = parts.join(days, [*keys, day])
    as_now = F.struct(F.when(F.col("previous").isNotNull(), F.col(day)).alias("at"), row.alias("now"), F.when(F.lit(False), row).alias("before"))
    as_before = F.struct(F.col("next").alias("at"), F.when(F.lit(False), row).alias("now"), row.alias("before"))
    both = seen.select(*keys, item, F.explode(F.array(as_now, as_before)).alias("s")).where("s.at IS NOT NULL")
    return both.groupBy(*keys, F.col("s.at").alias(day), item).agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
