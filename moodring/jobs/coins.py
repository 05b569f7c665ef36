"""Jobs over the cross-section of listed coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodring.jobs.index import sentiment_index
from moodring.plans import coins
from moodring.sources.tables import read_table

KEYS = ["panel"]


def price_index_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each change of the cap-weighted price index, split by coins that joined, left or stayed in the top 100."""
    return coins.price_index_attribution(read_table(spark, root, "coin_listings"), keys=KEYS)


def chained_market_index(spark: SparkSession, root: str) -> DataFrame:
    """Market price level that coins joining or leaving the top 100 cannot move."""
    return coins.chained_market_index(read_table(spark, root, "coin_listings"), keys=KEYS)


def coin_sentiment_beta(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each coin's daily return moves with its panel's sentiment."""
    return coins.coin_sentiment_beta(read_table(spark, root, "coin_listings"), sentiment_index(spark, root), KEYS)


def sentiment_size_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean returns of small to large coins after sentiment rose or fell."""
    return coins.sentiment_size_returns(read_table(spark, root, "coin_listings"), sentiment_index(spark, root), KEYS)
