"""Cross-section operators over listed coins: cleaning, top-n and cap-weighted totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.operators.precedence import keep_first

LISTING_SLOT = ("run_date", "page", "pos")


def latest_listing_rows(listings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                        keep: Sequence[str] | None = None) -> DataFrame:
    """One row per listing slot: exact repeats collapse and a re-fetched slot keeps its latest fetch.

    The winner is chosen by a map-side combinable aggregate on the slot, so
    even a panel holding most rows spreads over many tasks by date, page and
    position.  ``keep`` limits the carried columns (default: all).
    """
    return keep_first(listings, [*keys, *LISTING_SLOT], ["fetched_at"], descending=["fetched_at"], keep=keep)


def top_n_by_weight(df: DataFrame, n: int = 100, weight: str = "market_cap",
                    keys: Sequence[str] = DEFAULT_KEYS, day: str = "run_date",
                    order: Sequence[str] = ("page", "pos")) -> DataFrame:
    """First ``n`` rows with a weight per key and day, trusting the feed's own order.

    ``row_number() <= n`` plans a partial window-group limit before the shuffle,
    so each task sends at most ``n`` rows per day however large the listing.
    """
    w = Window.partitionBy(*keys, day).orderBy(*order)
    return (
        df.where(F.col(weight).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def cap_weighted_totals(top: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, day: str = "run_date",
                        price: str = "current_price", weight: str = "market_cap",
                        volume: str = "total_volume") -> DataFrame:
    """Per key and day: cap-weighted price, total cap, summed volume and coin count.

    A null price adds 0 to the numerator while its cap still counts in the
    denominator; a zero cap sum gives a null index; all-null volumes sum to 0.
    """
    return top.groupBy(*keys, day).agg(
        F.try_divide(F.coalesce(F.sum(F.col(price) * F.col(weight)), F.lit(0.0)),
                     F.sum(weight)).alias("price_index"),
        F.sum(weight).alias("total_market_cap"),
        F.coalesce(F.sum(volume), F.lit(0.0)).alias("total_volume"),
        F.count(F.lit(1)).alias("n_coins"),
    )
