"""Decoders of landed feed responses.

A landed response is a row ``payload_id, panel, source, run_date, page,
request, landed_at, body``.  Each decoder is a map-only transformation built
from Spark's JSON and regex expressions, so bodies are parsed in the JVM in
whatever partitions they were landed.  Validity rules are column
expressions; the same rules feed the decoders and the quarantine list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.functions import (
    epoch_millis_to_date,
    epoch_seconds_to_date,
    is_integer_text,
    is_number_text,
    let,
    millis_to_timestamp,
    parse_slash_date,
)
from moodring.operators.joins import pair_on_timestamp

# Shapes of the response bodies that the decoders read.
LISTED_COIN = "struct<id: string, symbol: string, market_cap: double, current_price: double, total_volume: double>"
GLOBAL_SCHEMA = "struct<data: struct<total_volume: struct<usd: double>>>"
MARKET_CHART_SCHEMA = "struct<prices: array<array<double>>, total_volumes: array<array<double>>>"
CHART_SCHEMA = "struct<values: array<struct<x: double, y: double>>>"
STATS_FIELD = "estimated_transaction_volume_usd"
STATS_SCHEMA = f"struct<{STATS_FIELD}: double>"
SCORE_SCHEMA = "struct<data: array<struct<timestamp: string, value: string>>>"

#: No single quotes, and the texts NaN and Infinity are not numbers.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
END_FIELD = "moodring_end_of_body"

# Markers of the chart embedded in a chatter page, and the form of one point.
CHART_CALL = "new Dygraph("
CHART_OPEN = "[["
CHART_CLOSE = "]]"
CHART_POINT = r'\["(\d{4}/\d{2}/\d{2})",(\d+(?:\.\d+)?)\]'

PAYLOAD_KEYS = ["payload_id", "panel", "source", "run_date"]


def of_source(payloads: DataFrame, source: str, request_contains: str | None = None) -> DataFrame:
    df = payloads.where(F.col("source") == source)
    if request_contains is not None:
        df = df.where(F.col("request").contains(request_contains))
    return df


# ---- contents and their validity ----------------------------------------------------

def is_blank(body: Column) -> Column:
    """Null, empty or whitespace only."""
    return body.isNull() | body.rlike(r"^\s*$")


def object_of(body: Column, schema: str) -> Column:
    """The body as a struct; null unless it is exactly one JSON object, strictly written."""
    return _whole(body, f"{schema[:-1]}, {END_FIELD}: int>", f'{{"{END_FIELD}":1}}', lambda last: last[END_FIELD] == 1)


def list_of(body: Column, element: str) -> Column:
    """The body as an array of structs; null unless it is exactly one JSON array of objects."""
    found = _whole(body, f"array<{element[:-1]}, {END_FIELD}: int>>", f'[{{"{END_FIELD}":1}}]', lambda last: F.get(last, F.lit(0))[END_FIELD] == 1)
    return let(found, lambda rows: F.when(F.forall(rows, lambda r: r.isNotNull()), rows))


def is_json(body: Column) -> Column:
    """True when text is exactly one JSON value, strictly written, of any kind and size."""
    return F.coalesce(_whole(body, "string", f'"{END_FIELD}"', lambda last: last == END_FIELD, or_null=True), F.lit(False))


def _whole(body: Column, schema: str, end: str, is_end, or_null: bool = False) -> Column:
    """The only value in ``body``, found in one parse.

    Parsers stop after the first value and miss what follows it.  Therefore the body is read as
    the first element of an array that ends in a known second one: any text behind the value
    breaks the array or adds elements.
    """
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(f",{end}]")), f"array<{schema}>", STRICT)
    complete = lambda p: (F.size(p) == 2) & is_end(F.get(p, F.lit(1)))
    return let(pair, lambda p: complete(p) if or_null else F.when(complete(p), F.get(p, F.lit(0))))


def contents(payloads: DataFrame, content: Column) -> DataFrame:
    """Add ``content`` to the responses that have one and drop the others and all bodies.

    As the output of a generator it is computed once, however often and wherever it is used.
    """
    return payloads.select(*(c for c in payloads.columns if c != "body"), F.explode(F.filter(F.array(content), lambda c: c.isNotNull())).alias("content"))


def listing_pages(payloads: DataFrame) -> DataFrame:
    """Listing responses that are arrays of objects."""
    return contents(of_source(payloads, "markets"), list_of(F.col("body"), LISTED_COIN))


def global_usd(body: Column) -> Column:
    return object_of(body, GLOBAL_SCHEMA)["data"]["total_volume"]["usd"]


def last_y(body: Column) -> Column:
    """``y`` of the last point by position; null for an empty chart."""
    return let(object_of(body, CHART_SCHEMA)["values"], lambda points: F.try_element_at(points, F.lit(-1))["y"])


def stats_value(body: Column) -> Column:
    """The field's number, or 0 if it is absent; null for an explicit null, a text or a bad body."""
    absent = ~F.coalesce(F.array_contains(F.json_object_keys(body), STATS_FIELD), F.lit(True))
    return let(object_of(body, STATS_SCHEMA), lambda c: F.when(c.isNotNull(), F.coalesce(c[STATS_FIELD], F.when(absent, F.lit(0.0)))))


def score_date(entry: Column) -> Column:
    return epoch_seconds_to_date(F.trim(entry["timestamp"]).try_cast("double"))


def score_entries(body: Column) -> Column:
    """The entries; null unless all have an integer-text timestamp within range and a numeric value text."""
    valid = lambda e: (e.isNotNull() & is_integer_text(e["timestamp"]) & score_date(e).isNotNull() & is_number_text(e["value"])
                       & (F.abs(F.trim(e["value"]).try_cast("double")) < float("inf")))
    return let(object_of(body, SCORE_SCHEMA)["data"], lambda entries: F.when(F.forall(entries, valid), entries))


def score_feeds(payloads: DataFrame, request_contains: str | None = None) -> DataFrame:
    """Score-feed responses of which every entry is valid."""
    return contents(of_source(payloads, "score_feed", request_contains), score_entries(F.col("body")))


def market_charts(payloads: DataFrame) -> DataFrame:
    """Market charts whose prices and volumes are arrays of pairs."""
    pairs = lambda points: F.coalesce(F.forall(points, lambda p: F.coalesce(F.size(p) == 2, F.lit(False))), F.lit(False))
    chart = let(object_of(F.col("body"), MARKET_CHART_SCHEMA), lambda c: F.when(pairs(c["prices"]) & pairs(c["total_volumes"]), c))
    return contents(of_source(payloads, "market_chart"), chart)


def point_charts(payloads: DataFrame, sources: Sequence[str], request_contains: str | None = None) -> DataFrame:
    """On-chain charts with an array of points."""
    df = payloads.where(F.col("source").isin(*sources))
    if request_contains is not None:
        df = df.where(F.col("request").contains(request_contains))
    return contents(df, object_of(F.col("body"), CHART_SCHEMA)["values"])


def embedded_chart(body: Column) -> Column:
    """Text of the first ``[[...]]`` array after the first chart call, or null."""
    call = F.locate(CHART_CALL, body)
    after = F.substr(body, call + len(CHART_CALL))
    start = F.locate(CHART_OPEN, after)
    rest = F.substr(after, start)
    end = F.locate(CHART_CLOSE, rest)
    found = (call > 0) & (start > 0) & (end > 0)
    return F.when(found, rest.substr(F.lit(1), end + 1))


# ---- decoders ----------------------------------------------------------------------

def decode_market_listing(payloads: DataFrame) -> DataFrame:
    """One row per listed coin of each valid listing page, with its 1-based position."""
    return listing_pages(payloads).select(
        "payload_id", "panel", "run_date", "page", F.posexplode("content").alias("pos0", "e"),
    ).select(
        "payload_id", "panel", "run_date", "page", (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("e.id").alias("coin_id"), F.col("e.symbol").alias("symbol"),
        F.col("e.market_cap").alias("market_cap"), F.col("e.current_price").alias("current_price"),
        F.col("e.total_volume").alias("total_volume"),
    )


def decode_global_volume(payloads: DataFrame) -> DataFrame:
    """Global 24h USD volume of every response that is a JSON object; null when absent or not a number."""
    return contents(of_source(payloads, "global"), object_of(F.col("body"), GLOBAL_SCHEMA)).select(
        "payload_id", "panel", "run_date", "landed_at", F.col("content.data.total_volume.usd").alias("volume_usd"))


def decode_market_chart(payloads: DataFrame) -> DataFrame:
    """Price and volume points of every valid market chart; see :func:`chart_pairs`."""
    return chart_pairs(market_charts(payloads))


def chart_pairs(charts: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Price points paired with the first volume point of exactly the same millisecond.

    Both arrays are exploded in one pass and paired by instant, so long charts
    never pair points in a nested loop.
    """
    points = charts.select("payload_id", *keys, F.posexplode(F.array("content.total_volumes", "content.prices")).alias("series", "points")).select(
        "payload_id", *keys, "series", F.posexplode("points").alias("pos", "p")).select(
        "payload_id", *keys, "series", "pos", F.get("p", F.lit(0)).alias("ms"), F.get("p", F.lit(1)).alias("price_index"))
    paired = pair_on_timestamp(points.where(F.col("ms").isNotNull()), "ms", ["payload_id"], value="price_index", out="dollar_volume")
    return paired.select(
        "payload_id", *keys, (F.col("pos") + 1).cast("int").alias("pos"), millis_to_timestamp("ms").alias("ts"),
        epoch_millis_to_date("ms").alias("date"), "price_index", "dollar_volume",
    )


def decode_chart_points(payloads: DataFrame, sources: Sequence[str] = ("address_chart", "tx_value_chart"),
                        request_contains: str | None = None) -> DataFrame:
    """Points of every valid on-chain chart; see :func:`chart_points`."""
    return chart_points(point_charts(payloads, sources, request_contains))


def chart_points(charts: DataFrame) -> DataFrame:
    """One row per chart point that has an ``x``; ``pos`` is its 1-based array position."""
    own = [c for c in charts.columns if c != "content"]
    return charts.select(*own, F.posexplode("content").alias("pos0", "e")).where(F.col("e.x").isNotNull()).select(
        *own, (F.col("pos0") + 1).cast("int").alias("pos"), epoch_seconds_to_date(F.col("e.x")).alias("date"), F.col("e.y").alias("value"))


def latest_chart_point(payloads: DataFrame, source: str = "address_chart",
                       request_contains: str = "timespan=3days") -> DataFrame:
    """``y`` of the last point by position of each short chart; empty charts and null ``y`` are rejected."""
    return contents(of_source(payloads, source, request_contains), last_y(F.col("body"))).select(
        "payload_id", "panel", "run_date", "landed_at", F.col("content").alias("value"))


def decode_stats_value(payloads: DataFrame) -> DataFrame:
    """Estimated transaction value of each valid stats object; an absent field counts as 0."""
    return contents(of_source(payloads, "stats"), stats_value(F.col("body"))).select(
        "payload_id", "panel", "run_date", "landed_at", F.col("content").alias("value"))


def decode_score_feed(payloads: DataFrame, request_contains: str | None = None) -> DataFrame:
    """Dated scores of every valid score-feed response; one malformed entry rejects the response."""
    return score_rows(score_feeds(payloads, request_contains))


def score_rows(feeds: DataFrame) -> DataFrame:
    """One row per entry; ``pos`` is its 1-based position."""
    own = [c for c in feeds.columns if c != "content"]
    return feeds.select(*own, F.posexplode("content").alias("pos0", "e")).select(
        *own, (F.col("pos0") + 1).cast("int").alias("pos"), score_date(F.col("e")).alias("date"),
        F.trim(F.col("e.value")).try_cast("double").alias("social_score"))


def extract_embedded_series(payloads: DataFrame) -> DataFrame:
    """Dated counts of the first chart array in each chatter page; null or text points are skipped."""
    chart = embedded_chart(F.col("body"))
    df = of_source(payloads, "chatter_page").where(F.col("body").isNotNull()).select(
        "payload_id", "panel", "run_date", "landed_at", chart.alias("chart")
    ).where(F.col("chart").isNotNull())
    points = F.arrays_zip(
        F.regexp_extract_all("chart", F.lit(CHART_POINT), 1).alias("d"),
        F.regexp_extract_all("chart", F.lit(CHART_POINT), 2).alias("n"),
    )
    return df.select(
        "payload_id", "panel", "run_date", "landed_at", F.posexplode(points).alias("pos0", "pt")
    ).select(
        "payload_id", "panel", "run_date", "landed_at", (F.col("pos0") + 1).cast("int").alias("pos"),
        parse_slash_date(F.col("pt.d")).alias("date"), F.col("pt.n").cast("double").alias("value"),
    )


def reject_reason(source: Column, request: Column, body: Column) -> Column:
    """Why a landed response cannot be decoded, or null when it can.

    A body is parsed once, as what its source should send; only one that fails is looked at
    again, to tell text that is no JSON from JSON that lacks what it should hold.
    """
    short_chart = (source == "address_chart") & F.coalesce(request.contains("timespan=3days"), F.lit(False))
    malformed = F.when(~is_json(body), F.lit("malformed"))
    failed = lambda value: F.when(value.isNull(), F.coalesce(malformed, F.lit("invalid")))
    return (
        F.when(is_blank(body), F.lit("empty"))
        .when(source == "global", failed(global_usd(body)))
        .when(short_chart, failed(last_y(body)))
        .when(source == "stats", failed(stats_value(body)))
        .when(source == "score_feed", failed(score_entries(body)))
        .when(source == "chatter_page", F.when(embedded_chart(body).isNull(), F.lit("invalid")))
        .otherwise(malformed)
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine list: every landed response that cannot be decoded, with the reason."""
    reason = reject_reason(F.col("source"), F.col("request"), F.col("body"))
    found = contents(payloads, reason)
    return found.select(*PAYLOAD_KEYS, F.col("content").alias("reason"))
