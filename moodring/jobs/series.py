"""Jobs over the stored snapshot files: per-source series, the aligned panel and its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.operators.factor import standardize
from moodring.operators.timeseries import (
    add_lags,
    first_difference,
    forward_fill,
    rolling_std,
    scale_to_max,
)
from moodring.plans.series import (
    aligned_sources,
    build_panel,
    file_scan,
    source_series,
)
from moodring.sources.tables import read_table

KEYS = ["panel"]


def _files(spark: SparkSession, root: str, source: str) -> DataFrame:
    return read_table(spark, root, f"{source}_files")


def _series(spark: SparkSession, root: str, source: str, values: list[str]) -> DataFrame:
    return source_series(_files(spark, root, source), source, values, KEYS)


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(_files(spark, root, s) for s in ("market", "onchain", "interest", "social"))


def market_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every market snapshot row with a readable date, tagged with its batch and line.

    Rows without a readable date are left out here and listed by ``snapshot_rejects``.
    """
    return file_scan(_files(spark, root, "market"), "market", KEYS)


def market_series(spark: SparkSession, root: str) -> DataFrame:
    """Price index and volume per panel and date, by file precedence."""
    return _series(spark, root, "market", ["price_index", "dollar_volume"])


def onchain_series(spark: SparkSession, root: str) -> DataFrame:
    """Address count and transaction value per panel and date, by file precedence."""
    return _series(spark, root, "onchain", ["active_addresses", "chain_usd"])


def interest_series(spark: SparkSession, root: str) -> DataFrame:
    """Search interest per panel and date, by file precedence."""
    return _series(spark, root, "interest", ["search_interest"])


def social_series(spark: SparkSession, root: str) -> DataFrame:
    """Social score per panel and date, by file precedence."""
    return _series(spark, root, "social", ["social_score"])


def source_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Secondary series left-joined onto each panel's market dates, gaps left null."""
    aligned = aligned_sources(*_sources(spark, root), KEYS)
    return aligned.select("panel", "date", "price_index", "dollar_volume", "active_addresses",
                          "chain_usd", "search_interest", "social_score")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-row sample deviation of the unscaled market price index."""
    series = _series(spark, root, "market", ["price_index"])
    return rolling_std(series, "price_index", 30, "volatility", KEYS).select(
        "panel", "date", "price_index", "volatility")


def max_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Market price index and volume scaled to 0-100 by their per-panel maximum."""
    series = _series(spark, root, "market", ["price_index", "dollar_volume"])
    return scale_to_max(series, ["price_index", "dollar_volume"], KEYS)


def interest_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Search interest carried forward over each panel's market dates."""
    spine = _series(spark, root, "market", []).select("panel", "date")
    interest = _series(spark, root, "interest", ["search_interest"])
    aligned = spine.join(interest, ["panel", "date"], "left")
    return forward_fill(aligned, ["search_interest"], KEYS).select("panel", "date", "search_interest")


def proxy_lags(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row lags of the market price index and volume, leading rows 0."""
    series = _series(spark, root, "market", ["price_index", "dollar_volume"])
    return add_lags(series, ["price_index", "dollar_volume"], 7, "_lag", KEYS).select(
        "panel", "date", "price_index", "dollar_volume", "price_index_lag", "dollar_volume_lag")


def price_index_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of the market price index."""
    series = _series(spark, root, "market", ["price_index"])
    return first_difference(series, "price_index", "change", KEYS)


def proxy_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Population z-scores of the market price index and volume on rows holding both."""
    series = _series(spark, root, "market", ["price_index", "dollar_volume"]).where(
        F.col("price_index").isNotNull() & F.col("dollar_volume").isNotNull())
    return standardize(series, ["price_index", "dollar_volume"], KEYS).select(
        "panel", "date", "price_index_z", "dollar_volume_z")


def proxy_panel(spark: SparkSession, root: str) -> DataFrame:
    """The aligned, scaled and filled seven-proxy panel."""
    return build_panel(*_sources(spark, root), KEYS)
