"""Cross-sections of listed coins over time: what moves the price index, and how returns follow sentiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.functions import nan_to_null
from moodring.operators.listings import latest_listing_rows, top_n_by_weight
from moodring.operators.precedence import keep_first
from moodring.operators.successive import successive
from moodring.plans.snapshots import TOP_N

FIGURES = ("market_cap", "current_price")
DECILES = 10


def _clean(listings: DataFrame) -> DataFrame:
    return listings.withColumns({c: nan_to_null(c) for c in FIGURES})


def top_listings(listings: DataFrame, n: int = TOP_N, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The first ``n`` coins with a market cap of each listing, from its latest fetch."""
    latest = latest_listing_rows(listings, keys, keep=["fetched_at", "coin_id", *FIGURES])
    return top_n_by_weight(_clean(latest), n, keys=keys)


def price_index_attribution(listings: DataFrame, n: int = TOP_N, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Change of the cap-weighted price index between successive listings, by coins that joined, left or stayed.

    A coin's part of the index is its price times its share of the listing's cap, so parts of
    coins that stayed also move when others come or go.  Listings without any cap do not count.
    """
    day = [*keys, "run_date"]
    parts = top_listings(listings, n, keys).groupBy(*day, "coin_id").agg(
        F.sum(F.coalesce(F.col("current_price") * F.col("market_cap"), F.lit(0.0))).alias("weighted"), F.sum("market_cap").alias("cap"))
    whole = parts.groupBy(*day).agg(F.sum("cap").alias("whole")).where("whole != 0")
    parts = parts.join(whole, day).select(*day, "coin_id", (F.col("weighted") / F.col("whole")).alias("part"))
    now, before = F.col("now.part"), F.col("before.part")
    joined, left = F.col("before").isNull(), F.col("now").isNull()
    total = lambda condition, value: F.sum(F.when(condition, value).otherwise(0.0))
    return successive(parts, "coin_id", ["part"], keys).groupBy(*day).agg(
        F.sum(F.coalesce(now, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))).alias("change"),
        total(joined, now).alias("from_joined"), total(left, -before).alias("from_left"), total(~joined & ~left, now - before).alias("from_stayed"),
        F.count_if(joined).alias("coins_joined"), F.count_if(left).alias("coins_left"))


def chained_market_index(listings: DataFrame, n: int = TOP_N, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """A price level chained from the returns of coins that are in two successive listings.

    Each return is weighted by the coin's earlier cap, so coins that join or leave do not move
    the level.  The first listing has level 100 and no return.
    """
    day = [*keys, "run_date"]
    coins = keep_first(top_listings(listings, n, keys), [*day, "coin_id"], ["page", "pos"], keep=FIGURES)
    price, old_price, old_cap = (F.col(c) for c in ("now.current_price", "before.current_price", "before.market_cap"))
    both = successive(coins, "coin_id", FIGURES, keys).withColumn("counts", F.coalesce((price > 0) & (old_price > 0) & (old_cap > 0), F.lit(False)))
    moved = both.groupBy(*day).agg(
        F.count_if("counts").alias("coins"),
        F.coalesce(F.try_divide(F.sum(F.when(F.col("counts"), old_cap * price / old_price)), F.sum(F.when(F.col("counts"), old_cap))) - 1, F.lit(0.0)).alias("market_return"))
    so_far = Window.partitionBy(*keys).orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.sum(F.log1p(F.coalesce("market_return", F.lit(0.0)))).over(so_far)
    return coins.select(*day).distinct().join(moved, day, "left").select(
        *day, F.coalesce("coins", F.lit(0)).alias("coins"), "market_return", (100 * F.exp(growth)).alias("level"))


def daily_coins(listings: DataFrame, positive: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per coin and day: the latest fetched one whose figures in ``positive`` are above 0, ties by page and position."""
    usable = _clean(listings).where(" AND ".join(f"{c} > 0" for c in positive))
    return keep_first(usable, [*keys, "run_date", "coin_id"], ["fetched_at", "page", "pos"], descending=["fetched_at"], keep=positive)


def coin_sentiment_beta(listings: DataFrame, index: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Least-squares slope of each coin's returns on the same days' changes of sentiment.

    ``days`` counts the days that have both; without variation of sentiment over them there is no slope.
    """
    coin = [*keys, "coin_id"]
    price = F.col("current_price")
    returns = daily_coins(listings, ["current_price"], keys).withColumn(
        "gain", price / F.lag(price).over(Window.partitionBy(*coin).orderBy("run_date")) - 1).where("gain IS NOT NULL")
    changes = index.where("delta_sentiment IS NOT NULL").select(*keys, F.col("date").alias("run_date"), "delta_sentiment")
    slopes = returns.join(changes, [*keys, "run_date"]).groupBy(*coin).agg(
        F.count("*").alias("days"), F.when(F.min("delta_sentiment") < F.max("delta_sentiment"), F.regr_slope("gain", "delta_sentiment")).alias("beta"))
    return listings.select(*coin).distinct().join(slopes, coin, "left").select(*coin, F.coalesce("days", F.lit(0)).alias("days"), "beta")


def sentiment_size_returns(listings: DataFrame, index: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mean returns to a coin's next day, by size decile and by whether sentiment rose.

    Decile 1 has the day's smallest caps: a coin's decile follows from the share of coins
    with a smaller cap on that day.
    """
    price, day = F.col("current_price"), Window.partitionBy(*keys, "run_date")
    coins = daily_coins(listings, ["current_price", "market_cap"], keys).withColumns({
        "gain": F.lead(price).over(Window.partitionBy(*keys, "coin_id").orderBy("run_date")) / price - 1,
        "decile": (F.floor(DECILES * (F.rank().over(day.orderBy("market_cap")) - 1) / F.count("*").over(day)) + 1).cast("int")})
    rose = index.where("delta_sentiment IS NOT NULL").select(*keys, F.col("date").alias("run_date"), (F.col("delta_sentiment") > 0).alias("rose"))
    return coins.where("gain IS NOT NULL").join(rose, [*keys, "run_date"]).groupBy(*keys, "decile", "rose").agg(
        F.count("*").alias("returns"), F.avg("gain").alias("mean_return"))
