"""Jobs computing the sentiment index, its diagnostics and the four-measure factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.operators.factor import (
    component_loadings,
    component_scores as score_rows,
    explained_variance,
    feature_moments,
    fit_first_component,
)
from moodring.plans.index import (
    index_contributions as contributions,
    index_model,
    lagged_panel,
    materialized,
    pooled_index,
    proxy_correlations,
    score_index,
    timing_selection as selection_table,
)
from moodring.plans.series import build_panel, source_series
from moodring.sources.tables import read_table

KEYS = ["panel"]

# Columns of the market and on-chain factor model, in loading order.
MEASURES = ["price_index", "dollar_volume", "active_addresses", "chain_usd"]


def _sources(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, f"{s}_files") for s in ("market", "onchain", "interest", "social")]


def _lagged(spark: SparkSession, root: str) -> DataFrame:
    return lagged_panel(build_panel(*_sources(spark, root), KEYS), keys=KEYS)


def sentiment_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily composite sentiment index per panel."""
    lagged = materialized(_lagged(spark, root))
    return score_index(lagged, index_model(lagged, keys=KEYS), keys=KEYS)


def market_wide_index(spark: SparkSession, root: str) -> DataFrame:
    """One sentiment index for the whole market, all panels pooled."""
    return pooled_index(*_sources(spark, root), KEYS).select("date", "sentiment", "delta_sentiment")


def timing_selection(spark: SparkSession, root: str) -> DataFrame:
    """Stage-1 current-or-lag choice per panel and proxy."""
    return selection_table(index_model(_lagged(spark, root), keys=KEYS), keys=KEYS)


def index_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Stage-2 loadings per panel and chosen feature."""
    return component_loadings(index_model(_lagged(spark, root), keys=KEYS), KEYS)


def index_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share of variance on the stage-2 component per panel."""
    return explained_variance(index_model(_lagged(spark, root), keys=KEYS), KEYS)


def proxy_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlations of the seven panel proxies."""
    return proxy_correlations(build_panel(*_sources(spark, root), KEYS), keys=KEYS)


def measure_rows(spark: SparkSession, root: str) -> DataFrame:
    """Market and on-chain series joined by date, rows holding all four measures."""
    market = source_series(read_table(spark, root, "market_files"), "market",
                           ["price_index", "dollar_volume"], KEYS)
    onchain = source_series(read_table(spark, root, "onchain_files"), "onchain",
                            ["active_addresses", "chain_usd"], KEYS)
    rows = market.join(onchain, [*KEYS, "date"])
    return rows.where(F.greatest(*[F.col(c).isNull() for c in MEASURES]) == F.lit(False))


def _measure_model(rows: DataFrame) -> DataFrame:
    return fit_first_component(feature_moments(rows, MEASURES, KEYS), MEASURES, KEYS)


def first_component_fit(spark: SparkSession, root: str) -> DataFrame:
    """Leading-component loadings of the four standardized measures per panel."""
    return component_loadings(_measure_model(measure_rows(spark, root)), KEYS)


def component_scores(spark: SparkSession, root: str) -> DataFrame:
    """Daily score of the four standardized measures on their leading component."""
    rows = measure_rows(spark, root)
    return score_rows(rows, _measure_model(rows), MEASURES, KEYS).select("panel", "date", "score")


def component_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share of variance on the leading component of the four measures per panel."""
    return explained_variance(_measure_model(measure_rows(spark, root)), KEYS)


def index_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per panel, date and chosen feature: z-score, loading and its contribution to the day's index."""
    lagged = materialized(_lagged(spark, root))
    return contributions(lagged, index_model(lagged, keys=KEYS), keys=KEYS).select(
        "panel", "date", "feature", "z", "loading", "contribution")
