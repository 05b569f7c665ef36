"""Audit jobs over the stored snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodring.plans import audits
from moodring.plans.series import aligned_sources, source_series
from moodring.sources.tables import SNAPSHOT_TABLES, read_table

KEYS = ["panel"]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {source: read_table(spark, root, name) for source, name in SNAPSHOT_TABLES.items()}


def batch_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Social dates where overlapping files disagree, with the value precedence keeps."""
    return audits.batch_conflicts(read_table(spark, root, "social_files"), "social_score", KEYS)


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Market dates lacking each secondary measure, per panel."""
    t = _tables(spark, root)
    aligned = aligned_sources(t["market"], t["onchain"], t["interest"], t["social"], KEYS)
    return audits.source_coverage(aligned, ["active_addresses", "chain_usd", "search_interest", "social_score"], KEYS)


def stale_fill_runs(spark: SparkSession, root: str) -> DataFrame:
    """How long search interest has been carried forward over the market dates."""
    t = _tables(spark, root)
    spine = source_series(t["market"], "market", [], KEYS)
    interest = source_series(t["interest"], "interest", ["search_interest"], KEYS)
    return audits.stale_fill_runs(spine.join(interest, [*KEYS, "date"], "left"), "search_interest", KEYS)


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows without a readable date or with a value that is not a number."""
    return audits.snapshot_rejects(_tables(spark, root), KEYS)


def batch_union(spark: SparkSession, root: str) -> DataFrame:
    """All snapshot sources as one long table of metric values."""
    return audits.batch_union(_tables(spark, root), KEYS).select(
        "panel", "source", "file_name", "line_no", "date", "metric", "value")
