"""Entry-point computations: daily refresh, history backfill and index vintages.

A warehouse is one folder holding ``snapshots/<source>`` tables (partitioned
by batch), ``rejects`` and ``published`` outputs.  The landed snapshot files
stay where they are; the stored state of a source is those files, with what the
warehouse holds for a key and batch replacing what landed for them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring import DEFAULT_KEYS
from moodring.plans.history import market_history, onchain_history, social_history
from moodring.plans.index import fit_and_score, index_outputs, lagged_panel, materialized
from moodring.plans.interest import interest_history, interest_snapshot
from moodring.plans.series import PANEL_VALUES, panel_from_aligned
from moodring.plans.snapshots import global_volume_by_day, listing_totals, onchain_snapshot, score_snapshot
from moodring.sources.payloads import payload_rejects
from moodring.sources.sinks import (
    HISTORY_BATCH,
    as_snapshot_rows,
    read_snapshot,
    snapshot_schema,
    write_snapshot,
)
from moodring.operators.sets import union_batches
from moodring.operators.timeseries import stamp_run_date
from moodring.sources.tables import SNAPSHOT_TABLES, SNAPSHOT_VALUES, TABLE_SCHEMAS, batch_of, snapshot_rows
from moodring.sources.replace import replace_tables

SOURCES = ("market", "onchain", "interest", "social")
VINTAGE_ROWS = 500_000  # about so many rows of vintages are sorted in a task


def snapshot_dir(warehouse: str, source: str) -> str:
    return f"{warehouse}/snapshots/{source}"


def interest_keys(source: str, keys: Sequence[str]) -> list[str]:
    """What a stored row belongs to: interest is kept by keyword as well."""
    return [*keys, "keyword"] if source == "interest" else [*keys]


def read_store(spark: SparkSession, warehouse: str, source: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """A source's rows in the warehouse; none if nothing was written yet."""
    return read_snapshot(spark, snapshot_dir(warehouse, source), snapshot_schema(SNAPSHOT_VALUES[source], interest_keys(source, keys)))


def replace_batches(spark: SparkSession, rows: DataFrame, warehouse: str, source: str,
                    keys: Sequence[str] = DEFAULT_KEYS) -> None:
    """Store rows so that they replace their keys' part of each batch; other keys' rows stay."""
    before = read_store(spark, warehouse, source, keys)
    others = (before.join(rows.select("batch").distinct(), "batch", "left_semi")
              .join(rows.select(*keys, "batch").distinct(), [*keys, "batch"], "left_anti"))
    write_snapshot(materialized(others.unionByName(rows)), snapshot_dir(warehouse, source))


def stored_snapshots(spark: SparkSession, landed: Mapping[str, DataFrame], warehouse: str,
                     keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, DataFrame]:
    """Each source's stored rows: a key's batch in the warehouse replaces its landed batch of the same name.

    Of the keywords in the warehouse, each key's first one feeds the index.
    """
    out = {}
    for source in SOURCES:
        files = landed[source].withColumn("batch", batch_of("file_name", source))
        rewritten = read_store(spark, warehouse, source, keys)
        if source == "interest":
            first = rewritten.groupBy(*keys).agg(F.min("keyword").alias("keyword"))
            rewritten = rewritten.join(first, [*keys, "keyword"], "left_semi")
        files = files.join(rewritten.select(*keys, "batch").distinct(), [*keys, "batch"], "left_anti").unionByName(
            rewritten.select(*files.columns))
        out[source] = files.drop("batch")
    return out


def publish(outputs: Mapping[str, DataFrame], warehouse: str, keys: Sequence[str] = DEFAULT_KEYS) -> str:
    """Replace the published index (ordered by key and date) and its diagnostics; returns the index's folder.

    Everything is computed and written before the first table is replaced, so a build that
    fails leaves the published tables as they were.
    """
    ordered = {**outputs, "index": outputs["index"].orderBy(*keys, "date")}
    replace_tables({f"{warehouse}/published/{name}": table for name, table in ordered.items()})
    return f"{warehouse}/published/index"


def build_and_publish(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: str,
                      keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Compute the index from the given snapshot rows, publish it and read the published index back."""
    outputs = index_outputs(sources["market"], sources["onchain"], sources["interest"], sources["social"], keys)
    return spark.read.parquet(publish(outputs, warehouse, keys))


def daily_feeds() -> dict[str, Column]:
    """Which responses belong to a source's daily batches."""
    source, request = F.col("source"), F.coalesce(F.col("request"), F.lit(""))
    return {
        "market": source == "global",
        "onchain": ((source == "address_chart") & request.contains("timespan=3days")) | (source == "stats"),
        "social": (source == "score_feed") & request.contains("limit=7") & ~request.contains("limit=730"),
    }


def daily_batches(listings: DataFrame, payloads: DataFrame, chunks: DataFrame, day: str,
                  keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, DataFrame]:
    """Snapshot rows of every batch that something landed for on ``day``, per source.

    A late response belongs to the run date it was requested for, so that batch is rebuilt,
    from all that had landed by the end of the day.
    """
    today = F.to_date(F.lit(day))
    batch = [*keys, "run_date"]
    feeds = daily_feeds()
    touched = {name: payloads.where(feed & (F.to_date("landed_at") == today)).select(*batch) for name, feed in feeds.items()}
    touched["market"] = touched["market"].unionByName(listings.where(F.to_date("fetched_at") == today).select(*batch))
    known = {name: payloads.where(feed & (F.to_date("landed_at") <= today)).join(touched[name].distinct(), batch, "left_semi")
             for name, feed in feeds.items()}
    listed = listings.where(F.to_date("fetched_at") <= today).join(touched["market"].distinct(), batch, "left_semi")

    interest = stamp_run_date(interest_snapshot(chunks, day, keys=keys), day, "run_date")
    return rebuilt_batches(listed, known, interest, keys)


def rebuilt_batches(listings: DataFrame, feeds: Mapping[str, DataFrame], interest: DataFrame,
                    keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, DataFrame]:
    """Snapshot rows of every source's batches, from all that has landed for them."""
    batch = [*keys, "run_date"]
    totals = listing_totals(listings, keys=keys).select(*batch, "price_index", "total_market_cap")
    market = (
        global_volume_by_day(feeds["market"], keys).withColumnRenamed("volume_usd", "dollar_volume")
        .join(listings.select(*batch).distinct(), batch).join(totals, batch, "left")
        .withColumns({"date": F.col("run_date"), "total_market_cap": F.coalesce("total_market_cap", F.lit(0.0))})
    )
    onchain = onchain_snapshot(feeds["onchain"], keys=keys).withColumn("run_date", F.col("date"))
    rows = {"market": market, "onchain": onchain, "interest": interest, "social": score_snapshot(feeds["social"], keys=keys)}
    newest_first = {"social": [F.col("date").desc()]}
    return {name: as_snapshot_rows(df, name, SNAPSHOT_VALUES[name], line_order=newest_first.get(name), keys=interest_keys(name, keys))
            for name, df in rows.items()}


def daily_refresh(spark: SparkSession, landed: Mapping[str, DataFrame], listings: DataFrame, payloads: DataFrame,
                  chunks: DataFrame, day: str, warehouse: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rebuild the batches that ``day``'s landings touch, quarantine its bad payloads, rebuild the index.

    Returns the rows stored by this run.  A batch without valid input leaves the stored one
    as it is, and the other sources proceed.  The warehouse may hold earlier days; a rerun
    replaces the same rows.
    """
    todays = payloads.where(F.to_date("landed_at") == F.to_date(F.lit(day)))
    replace_tables({f"{warehouse}/rejects/landed={day}": payload_rejects(todays)})
    stored = []
    for source, rows in daily_batches(listings, payloads, chunks, day, keys).items():
        rows = materialized(rows)
        replace_batches(spark, rows, warehouse, source, keys)
        measures = [F.col(v) if v in rows.columns else F.lit(None).cast("double").alias(v)
                    for name in ("market", "onchain", "social", "interest") for v in SNAPSHOT_VALUES[name]]
        keyword = F.col("keyword") if source == "interest" else F.lit("")
        stored.append(rows.select(F.lit(source).alias("source"), *keys, F.to_date("batch").alias("run_date"), keyword.alias("keyword"),
                                  F.col("obs_date").alias("date"), *measures))
    build_and_publish(spark, stored_snapshots(spark, landed, warehouse, keys), warehouse, keys)
    return reduce(DataFrame.unionByName, stored)


def history_backfill(spark: SparkSession, payloads: DataFrame, chunks: DataFrame, as_of: str, warehouse: str,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Decode the history responses and replace their keys' history batches; return the stored history.

    Keys without a history response this time keep what is stored for them.
    """
    histories = {
        "market": market_history(payloads, keys).withColumn("total_market_cap", F.lit(None).cast("double")),
        "onchain": onchain_history(payloads, keys=keys),
        "social": social_history(payloads, keys=keys),
        "interest": interest_history(chunks, as_of, keys=keys),
    }
    parts = []
    for source, series in histories.items():
        values, own_keys = SNAPSHOT_VALUES[source], interest_keys(source, keys)
        rows = as_snapshot_rows(series, source, values, batch=HISTORY_BATCH, keys=own_keys)
        replace_batches(spark, rows, warehouse, source, keys)
        stored = read_store(spark, warehouse, source, keys).where(F.col("batch") == HISTORY_BATCH)
        keyword = F.col("keyword") if source == "interest" else F.lit("")
        parts.append(stored.select(*keys, F.lit(source).alias("source"), keyword.alias("keyword"), "line_no", F.col("obs_date").alias("date"),
                                   *values).unpivot([*keys, "source", "keyword", "line_no", "date"], values, "metric", "value"))
    return reduce(DataFrame.unionByName, parts)


def interest_of_days(chunks: DataFrame, first: str, last: str, days: int = 30, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """:func:`interest_snapshot` as of every day from ``first`` to ``last``: a value goes to the days whose trailing range holds it."""
    newest = interest_snapshot(chunks, last, (date.fromisoformat(last) - date.fromisoformat(first)).days + days, keys)
    start, end = F.greatest(F.col("date"), F.to_date(F.lit(first))), F.least(F.date_add("date", days), F.to_date(F.lit(last)))
    return newest.withColumn("run_date", F.explode(F.sequence(start, end)))


def replay_archive(spark: SparkSession, listings: DataFrame, payloads: DataFrame, chunks: DataFrame, warehouse: str,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Fill a store from everything that has ever landed, and build the index from it alone.

    The store then equals one that got the history first and a refresh on each day since: the
    last refresh that touches a batch sees all that has landed for it, so every batch is
    rebuilt once from all its landings instead of day by day.
    """
    landed = payloads.select(F.to_date("landed_at").alias("day")).unionByName(listings.select(F.to_date("fetched_at").alias("day")))
    bounds = landed.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if bounds.last:
        first, last = bounds.first.isoformat(), bounds.last.isoformat()
        history_backfill(spark, payloads, chunks, last, warehouse, keys)
        feeds = {name: payloads.where(feed) for name, feed in daily_feeds().items()}
        for source, rows in rebuilt_batches(listings, feeds, interest_of_days(chunks, first, last, keys=keys), keys).items():
            replace_batches(spark, rows, warehouse, source, keys)
        replace_tables({f"{warehouse}/rejects": payload_rejects(payloads)})
    nothing = {source: spark.createDataFrame([], TABLE_SCHEMAS[table]) for source, table in SNAPSHOT_TABLES.items()}
    return build_and_publish(spark, stored_snapshots(spark, nothing, warehouse, keys), warehouse, keys)


def dated_candidates(landed: Mapping[str, DataFrame], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per key and date with all that any run date may see of it.

    Daily files sort by their run date and all before the history file, so for any run date
    the winner of a date is its earliest daily row once that batch is stored, and its history
    row before.  Per source these are ``<source>_daily``, with the day it was ``stored_on``, and
    ``<source>_history``; either may be null.
    """
    found, columns = [], []
    for source in SOURCES:
        batch = batch_of("file_name", source)
        place, row = ("file_name", "line_no"), F.struct(*PANEL_VALUES[source]).alias("row")
        stored_on = F.try_to_date(batch, "yyyy-MM-dd")
        daily = F.when(stored_on.isNotNull(), F.struct(*place, stored_on.alias("stored_on"), row))
        history = F.when(batch == HISTORY_BATCH, F.struct(*place, row))
        found.append(snapshot_rows(landed[source], source, PANEL_VALUES[source], keys).select(
            *keys, "date", daily.alias(f"{source}_daily"), history.alias(f"{source}_history")))
        columns += [f"{source}_daily", f"{source}_history"]
    first = union_batches(*found).groupBy(*keys, "date").agg(*(F.min(c).alias(c) for c in columns))
    return first.withColumns({c: F.col(c).dropFields("file_name", "line_no") for c in columns})


def index_vintages(spark: SparkSession, landed: Mapping[str, DataFrame], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """For every run date, the index built only from the batches stored by that day.

    A vintage holds every date, so all vintages together are the series times the run dates.
    Only the series are shuffled, once for each month of run dates; a task then derives the
    vintages of its keys and months, and aligns, fits and scores them where they are.
    """
    days = reduce(DataFrame.unionByName, (
        landed[source].select(F.try_to_date(batch_of("file_name", source), "yyyy-MM-dd").alias("run_date")) for source in SOURCES))
    days = days.where(F.col("run_date").isNotNull()).distinct()
    tasks = landed["market"].count() * days.count() // VINTAGE_ROWS + 1
    months = days.groupBy(F.trunc("run_date", "month").alias("run_month")).agg(F.sort_array(F.collect_list("run_date")).alias("run_dates"))

    series = dated_candidates(landed, keys).crossJoin(F.broadcast(months)).repartition(tasks, *keys, "run_month")
    seen = series.withColumn("run_date", F.explode("run_dates")).select(*keys, "run_month", "run_date", "date", *(
        F.when(F.col(f"{source}_daily.stored_on") <= F.col("run_date"), F.col(f"{source}_daily.row")).otherwise(F.col(f"{source}_history.row")).alias(source)
        for source in SOURCES))
    group = [*keys, "run_month", "run_date"]
    aligned = seen.where(F.col("market").isNotNull()).select(*group, "date", *(f"{source}.{v}" for source in SOURCES for v in PANEL_VALUES[source]))
    return fit_and_score(lagged_panel(panel_from_aligned(aligned, group), keys=group), keys=group).drop("run_month")


def index_revisions(vintages: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """How much each run date's index revises the previous run date's index on their shared dates.

    Whole-sample scaling and fitting mean a new day can move every earlier
    value; this measures it.  The vintages are read once: a window over each
    date's values meets every value with the one before it, and those that skip
    the key's previous vintage are left out afterwards.
    """
    of_date = Window.partitionBy(*keys, "date").orderBy("run_date")
    paired = vintages.select(*keys, "run_date", "sentiment", F.lag("run_date").over(of_date).alias("prev_run_date"),
                             F.lag("sentiment").over(of_date).alias("prev_sentiment"))
    change = F.col("sentiment") - F.col("prev_sentiment")
    revisions = paired.groupBy(*keys, "run_date", "prev_run_date").agg(
        F.count(F.lit(1)).alias("shared_dates"),
        F.max(F.abs(change)).alias("max_abs_revision"),
        F.avg(F.abs(change)).alias("mean_abs_revision"),
        F.avg(F.signum(F.col("sentiment")) * F.signum(F.col("prev_sentiment"))).alias("sign_agreement"),
    )
    earlier = Window.partitionBy(*keys).orderBy(F.unix_date("run_date").cast("long")).rangeBetween(Window.unboundedPreceding, -1)
    return revisions.withColumn("_previous", F.max("run_date").over(earlier)).where("prev_run_date = _previous").drop("_previous")
