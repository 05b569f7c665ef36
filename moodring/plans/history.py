"""History backfills: long series decoded from one landed history response per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.operators.joins import pair_on_date
from moodring.operators.precedence import keep_first
from moodring.sources.payloads import chart_pairs, chart_points, market_charts, point_charts, score_feeds, score_rows

# Newest request day first, then the first landing of that day.
NEWEST_REQUEST = ["run_date", "landed_at", "payload_id"]


def newest_valid(responses: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group, the valid response with the latest run date, then earliest landing, with its content."""
    return keep_first(responses, group, NEWEST_REQUEST, descending=["run_date"], keep=["payload_id", "content"])


def market_history(payloads: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily price and volume from each key's newest valid market chart; the earliest pair of a day wins."""
    pairs = chart_pairs(newest_valid(market_charts(payloads), keys), keys)
    return keep_first(pairs, [*keys, "date"], ["pos"], keep=["price_index", "dollar_volume"])


def chart_series(payloads: DataFrame, source: str, name: str, request_contains: str,
                 keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One named daily series from each key's newest valid chart of ``source``; the first point of a day wins."""
    points = chart_points(newest_valid(point_charts(payloads, [source], request_contains), keys))
    first = keep_first(points, [*keys, "date"], ["pos"], keep=["value"])
    return first.withColumnRenamed("value", name)


def onchain_history(payloads: DataFrame, request_contains: str = "timespan=2years",
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Addresses and transaction value matched by day; a day missing on either side is dropped."""
    addresses = chart_series(payloads, "address_chart", "active_addresses", request_contains, keys)
    value = chart_series(payloads, "tx_value_chart", "chain_usd", request_contains, keys)
    return pair_on_date(addresses, value, keys).select(*keys, "date", "active_addresses", "chain_usd")


def social_history(payloads: DataFrame, request_contains: str = "limit=730",
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily scores from each key's newest valid long score-feed response; the first entry of a day wins."""
    entries = score_rows(newest_valid(score_feeds(payloads, request_contains), keys))
    return keep_first(entries, [*keys, "date"], ["pos"], keep=["social_score"])
