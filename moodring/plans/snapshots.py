"""Daily snapshots: one day's observation per panel, decoded from what landed that day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.operators.joins import override_metric, project_rename
from moodring.operators.listings import cap_weighted_totals, latest_listing_rows, top_n_by_weight
from moodring.operators.precedence import keep_first
from moodring.operators.timeseries import last_n
from moodring.sources.payloads import (
    decode_global_volume,
    decode_stats_value,
    extract_embedded_series,
    latest_chart_point,
    listing_pages,
    of_source,
    score_feeds,
    score_rows,
)

TOP_N = 100
SCORE_DAYS = 7
SCRAPED_POINTS = 30
EARLIEST_LANDING = ["landed_at", "payload_id"]


def first_landed(df: DataFrame, keep: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS,
                 day: str = "run_date") -> DataFrame:
    """Per key and day, the row landed first (earliest ``landed_at``, then smallest ``payload_id``)."""
    return keep_first(df, [*keys, day], EARLIEST_LANDING, keep=[*EARLIEST_LANDING, *keep])


def global_volume_by_day(payloads: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Global USD volume per key and run date from the first landed response that holds a number."""
    volumes = decode_global_volume(payloads).where(F.col("volume_usd").isNotNull())
    return first_landed(volumes, ["volume_usd"], keys).select(*keys, "run_date", "volume_usd")


def listing_totals(listings: DataFrame, n: int = TOP_N, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Cap-weighted price, total cap, summed volume and coin count of each day's top ``n`` listed coins."""
    figures = ["market_cap", "current_price", "total_volume"]
    latest = latest_listing_rows(listings, keys, keep=["fetched_at", *figures])
    return cap_weighted_totals(top_n_by_weight(latest, n, keys=keys), keys)


def market_snapshot(listings: DataFrame, payloads: DataFrame, n: int = TOP_N,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily market row per key: listing totals with the global volume; no global figure, no row."""
    totals = listing_totals(listings, n, keys).withColumnRenamed("total_volume", "dollar_volume")
    volume = global_volume_by_day(payloads, keys).withColumnRenamed("volume_usd", "dollar_volume")
    # The summed coin volume always gives way to the global figure; without it there is no row.
    return override_metric(totals, volume, "dollar_volume", keys, date="run_date").select(
        *keys, F.col("run_date").alias("date"), "price_index", "dollar_volume", "total_market_cap")


def listing_payload_snapshot(payloads: DataFrame, n: int = TOP_N, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily market row straight from listing pages: the first landed valid page per key and day.

    The top-``n`` cut and the sums run inside the row on the decoded array, so
    a page never has to be exploded and shuffled.
    """
    capped = F.slice(F.filter("content", lambda e: e["market_cap"].isNotNull()), 1, n)
    first = first_landed(listing_pages(payloads).withColumn("coins", capped), ["coins"], keys)
    coins = first.select(*keys, "run_date", "coins").where(F.size("coins") > 0)
    cap_sum = F.aggregate("coins", F.lit(0.0), lambda acc, e: acc + e["market_cap"])
    weighted = F.aggregate("coins", F.lit(0.0),
                           lambda acc, e: acc + F.coalesce(e["current_price"] * e["market_cap"], F.lit(0.0)))
    totals = coins.select(*keys, "run_date", F.try_divide(weighted, cap_sum).alias("price_index"),
                          cap_sum.alias("total_market_cap"))
    return totals.join(global_volume_by_day(payloads, keys), [*keys, "run_date"]).select(
        *keys, F.col("run_date").alias("date"), "price_index",
        F.col("volume_usd").alias("dollar_volume"), "total_market_cap")


def onchain_snapshot(payloads: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily on-chain row per key, stamped with the run date; needs both the address chart and the stats."""
    day = {c: c for c in (*keys, "run_date")}
    addresses = project_rename(first_landed(latest_chart_point(payloads), ["value"], keys), {**day, "value": "active_addresses"})
    value = project_rename(first_landed(decode_stats_value(payloads), ["value"], keys), {**day, "value": "chain_usd"})
    paired = addresses.join(value, [*keys, "run_date"])
    # Observations carry the run date, not the chart point's own day.
    return paired.select(*keys, F.col("run_date").alias("date"), "active_addresses", "chain_usd")


def score_snapshot(payloads: DataFrame, days: int = SCORE_DAYS, request_contains: str = "limit=7",
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The ``days`` latest dated scores of the first landed valid score-feed response per key and day."""
    first = first_landed(score_feeds(payloads, request_contains), ["content"], keys)
    per_date = keep_first(score_rows(first), [*keys, "run_date", "date"], ["pos"], keep=["social_score"])
    return last_n(per_date, days, [*keys, "run_date"], [F.col("date").desc()]).select(
        *keys, "run_date", "date", "social_score")


def scraped_snapshot(payloads: DataFrame, points: int = SCRAPED_POINTS,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The last ``points`` counts scraped from the first landed non-null chatter page per key and day."""
    pages = of_source(payloads, "chatter_page").where(F.col("body").isNotNull())
    first = first_landed(pages, [], keys).select("payload_id")
    series = extract_embedded_series(payloads).join(first, "payload_id", "left_semi")
    return last_n(series, points, [*keys, "run_date"], [F.col("pos").desc()]).select(
        *keys, "run_date", "date", F.col("value").alias("social_score"))


def social_snapshot(payloads: DataFrame, use_score_feed: bool = True,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The day's social rows from the score feed, or from the scraped chatter chart.

    The source is chosen by the caller; there is no automatic fallback.
    """
    if use_score_feed:
        return score_snapshot(payloads, keys=keys)
    return scraped_snapshot(payloads, keys=keys)
