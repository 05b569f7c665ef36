"""Results do not depend on how the input is ordered or split into files."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodring.plans.index import sentiment_index
from moodring.plans.snapshots import listing_totals
from moodring.sources.tables import TABLE_SCHEMAS, read_table
from tests.compare import assert_same_rows

SOURCES = ("market", "onchain", "interest", "social")


def reshuffled(spark, root, name, scratch, pieces):
    folder = f"{scratch}/{name}-{pieces}"
    read_table(spark, root, name).orderBy(F.rand(pieces)).repartition(pieces).write.parquet(folder)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder)


def test_index_ignores_input_order_and_splits(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    base = sentiment_index(*[read_table(spark, root, f"{s}_files") for s in SOURCES]).toPandas()
    shuffled = sentiment_index(*[reshuffled(spark, root, f"{s}_files", scratch, 3 + i)
                                 for i, s in enumerate(SOURCES)]).toPandas()
    assert_same_rows(base, shuffled, rtol=1e-9, atol=1e-9)


def test_listing_totals_ignore_input_order_and_splits(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    base = listing_totals(read_table(spark, root, "coin_listings")).toPandas()
    shuffled = listing_totals(reshuffled(spark, root, "coin_listings", scratch, 7)).toPandas()
    assert_same_rows(base, shuffled, rtol=1e-9, atol=1e-6)
