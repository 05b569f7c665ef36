"""Decoders: generated payloads decode back to the rows they were built from; bad ones are quarantined."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from moodring.sources.payloads import (
    decode_chart_points,
    decode_global_volume,
    decode_market_chart,
    decode_market_listing,
    decode_score_feed,
    payload_rejects,
)
from tests.compare import assert_same_rows

T = dt.datetime(2024, 1, 2, 3)
SCHEMA = ("payload_id bigint, panel string, source string, run_date date, page int, request string, "
          "landed_at timestamp, body string")


def payloads(spark, rows):
    return spark.createDataFrame([(i + 1, "p", src, dt.date(2024, 1, 2), 1, req, T, body)
                                  for i, (src, req, body) in enumerate(rows)], SCHEMA)


def test_listing_round_trip(spark, data_dir):
    coins = spark.read.parquet(str(data_dir / "sf0.001" / "coin_listings.parquet")).where(
        (F.col("page") == 1) & (F.col("pos") <= 40)).dropDuplicates(["panel", "run_date", "page", "pos"])
    element = F.struct(F.col("coin_id").alias("id"), "symbol", "market_cap", "current_price", "total_volume")
    built = coins.groupBy("panel", "run_date", "page").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("pos", element.alias("e")))),
                              lambda x: x["e"])).alias("body"))
    landed = built.select(F.monotonically_increasing_id().alias("payload_id"), "panel", F.lit("markets").alias("source"),
                          "run_date", "page", F.lit("").alias("request"), F.lit(T).alias("landed_at"), "body")
    got = decode_market_listing(landed).drop("payload_id")
    expected = coins.select("panel", "run_date", "page", "pos", "coin_id", "symbol", "market_cap", "current_price",
                            "total_volume")
    assert_same_rows(expected.toPandas(), got.toPandas())


def test_chart_points_keep_positions_and_skip_points_without_x(spark):
    body = json.dumps({"status": "ok", "values": [{"x": 1704067200, "y": 1.5}, {"y": 2.0}, {"x": 1704153600}]})
    got = decode_chart_points(payloads(spark, [("address_chart", "timespan=2years", body)])).orderBy("pos").collect()
    assert [(r.pos, r.date, r.value) for r in got] == [(1, dt.date(2024, 1, 1), 1.5), (3, dt.date(2024, 1, 2), None)]


def test_one_bad_entry_rejects_the_whole_score_response(spark):
    good = json.dumps({"data": [{"value": "54", "timestamp": "1704067200"}, {"value": "7", "timestamp": "1704153600"}]})
    bad = json.dumps({"data": [{"value": "54", "timestamp": "1704067200"}, {"value": "n/a", "timestamp": "1704153600"}]})
    got = decode_score_feed(payloads(spark, [("score_feed", "limit=7", good), ("score_feed", "limit=7", bad)]))
    assert sorted((r.payload_id, r.pos, r.social_score) for r in got.collect()) == [(1, 1, 54.0), (1, 2, 7.0)]


def test_reject_reasons(spark):
    # Made-up responses, several deliberately broken.
    rows = [
        ("global", "", None),
        ("global", "", "   "),
        ("global", "", '{"data": {"total_volume": {"usd": 12'),
        ("global", "", '{"data": {"total_volume": {"eur": 12.0}}}'),
        ("global", "", '{"data": {"total_volume": {"usd": 12.0}}}'),
        ("address_chart", "timespan=3days", '{"values": []}'),
        ("address_chart", "timespan=3days", '{"values": [{"x": 1, "y": null}]}'),
        ("address_chart", "timespan=2years", '{"values": []}'),
        ("stats", "", '{"estimated_transaction_volume_usd": null}'),
        ("stats", "", "{}"),
        ("score_feed", "limit=7", '{"data": [{"value": "n/a", "timestamp": "1704067200"}]}'),
        ("chatter_page", "", "<html>no chart here</html>"),
        ("chatter_page", "", '<p>new Dygraph(el, [["2024/01/01",1]])</p>'),
        ("markets", "", "[{"),
        ("stats", "", "\n\t "),
    ]
    got = {r.payload_id: r.reason for r in payload_rejects(payloads(spark, rows)).collect()}
    assert got == {1: "empty", 2: "empty", 3: "malformed", 4: "invalid", 6: "invalid", 7: "invalid",
                   9: "invalid", 11: "invalid", 12: "invalid", 14: "malformed", 15: "empty"}


def test_no_response_is_both_decoded_and_rejected_and_none_stops_the_query(spark):
    """Made-up broken responses: each is rejected, gives no rows, and the good one beside it is decoded."""
    good = '{"data": {"total_volume": {"usd": 5}}}'
    bad = [("global", "", '{"data": {"total_volume": {"usd": "NaN"}}}', "invalid"),
           ("global", "", good + " xx", "malformed"),
           ("stats", "", '{"estimated_transaction_volume_usd": "Infinity"}', "invalid"),
           ("address_chart", "timespan=3days", '{"values": [{"x": 1, "y": "NaN"}]}', "invalid"),
           ("score_feed", "limit=7", '{"data": [{"value": "7", "timestamp": "99999999999999999999999"}]}', "invalid")]
    landed = payloads(spark, [("global", "", good), *[b[:3] for b in bad]])
    rejects = {r.payload_id: r.reason for r in payload_rejects(landed).collect()}
    assert rejects == {i + 2: b[3] for i, b in enumerate(bad)}
    numbers = decode_global_volume(landed).where("volume_usd IS NOT NULL").collect()
    assert [r.payload_id for r in numbers] == [1]
    assert decode_score_feed(landed).count() == 0


def test_points_that_no_date_fits_do_not_stop_a_chart(spark):
    rows = payloads(spark, [
        ("address_chart", "timespan=2years", '{"values": [{"x": 1704067200000000000, "y": 1}, {"x": 1704067200, "y": 2}]}'),
        ("market_chart", "days=365", '{"prices": [[1704067200000]], "total_volumes": []}'),
        ("market_chart", "days=365", '{"prices": [[1704067200000, 3]], "total_volumes": [[1704067200000, 4]]}')])
    assert [(r.date, r.value) for r in decode_chart_points(rows).orderBy("pos").collect()] == [(None, 1.0), (dt.date(2024, 1, 1), 2.0)]
    assert [(r.payload_id, r.price_index, r.dollar_volume) for r in decode_market_chart(rows).collect()] == [(3, 3.0, 4.0)]


def test_bodies_are_strict_json_and_hold_one_value(spark):
    """Made-up bodies: what looks like JSON to a lenient parser is malformed, JSON of another shape is invalid."""
    good = '{"data": [{"timestamp": "86400", "value": "5"}]}'
    bodies = {good: None, good.replace('"', "'"): "malformed", good + " x": "malformed", good + "," + good: "malformed", good + "]": "malformed", good[:-1]: "malformed",
              '{"data": [], "note": "a\tb"}': "malformed", '{"data": NaN}': "malformed", "[1]": "invalid", "7": "invalid", '{"data": 5}': "invalid", "null": "invalid", " ": "empty",
              '{"data": [{"timestamp": "86400", "value": "x"}]}': "invalid", '{"data": []}': None, None: "empty"}
    rows = [(i, "p", "score_feed", "limit=7", body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "payload_id long, panel string, source string, request string, body string").withColumns(
        {"run_date": F.lit("2024-01-01").cast("date"), "landed_at": F.lit("2024-01-01").cast("timestamp")})
    assert {r.payload_id: r.reason for r in payload_rejects(table).collect()} == {i: reason for i, reason in enumerate(bodies.values()) if reason}
    assert [(r.payload_id, r.social_score) for r in decode_score_feed(table).collect()] == [(0, 5.0)]
