"""Row-counted window operators over per-key daily series.

Every window is ``partitionBy(keys).orderBy(date)``.  Series are deduplicated
to one row per key and date before they reach these operators, so a window
partition is bounded by the number of days, not by the number of landed rows.
Consecutive operators share one partitioning and sort order, so a chain of
them costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS


def series_window(keys: Sequence[str] = DEFAULT_KEYS, order: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def rolling_std(df: DataFrame, col: str, n: int = 30, out: str = "volatility",
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Trailing sample standard deviation over ``n`` rows, null unless all ``n`` are non-null."""
    frame = series_window(keys).rowsBetween(1 - n, 0)
    full = F.count(col).over(frame) == n
    return df.withColumn(out, F.when(full, F.stddev_samp(col).over(frame)))


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Carry the latest non-null value forward without limit."""
    frame = series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(frame) for c in cols})


def add_lags(df: DataFrame, cols: Sequence[str], n: int = 7, suffix: str = "_lag",
             keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Add each column's value ``n`` rows earlier; a missing or null earlier value is 0."""
    w = series_window(keys)
    return df.withColumns({f"{c}{suffix}": F.coalesce(F.lag(c, n).over(w), F.lit(0.0)) for c in cols})


def first_difference(df: DataFrame, col: str, out: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Value minus the previous row's value; null on the first row or next to a null."""
    return df.withColumn(out, F.col(col) - F.lag(col, 1).over(series_window(keys)))


def scaled_to_max(c: str, max_col: Column) -> Column:
    """``x / max * 100``, unchanged when the max is 0 or null; a negative max flips signs."""
    x = F.col(c)
    return F.when(max_col.isNull() | (max_col == 0), x).otherwise(F.try_divide(x, max_col) * 100.0)


def scale_to_max(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Scale each column by its per-key maximum to a 0-100 range (not min-max)."""
    whole = Window.partitionBy(*keys)
    return df.withColumns({c: scaled_to_max(c, F.max(c).over(whole)) for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the columns is null or NaN."""
    return df.na.drop(subset=list(cols))


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.fill(0.0, subset=list(cols))


def stamp_run_date(df: DataFrame, run_date: str, col: str = "date") -> DataFrame:
    """Label an observation with the day it was fetched rather than its own day.

    The run date is passed in, never taken from the clock, so a rerun of an
    old day labels the same way.
    """
    return df.withColumn(col, F.to_date(F.lit(run_date)))


def trailing_range(df: DataFrame, as_of: str, days: int, col: str = "date") -> DataFrame:
    """Keep ``as_of - days`` to ``as_of``, both included."""
    end = F.to_date(F.lit(as_of))
    return df.where(F.col(col).between(F.date_sub(end, days), end))


def last_n(df: DataFrame, n: int, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first ``n`` rows per group by ``order`` (pass descending columns for "last")."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
