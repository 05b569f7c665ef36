"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodring.session import fresh_dir


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def unused(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with as many underscores in front as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name in taken:
            name = f"_{name}"
        out.append(name)
    return out


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    This computes it once, cuts its lineage, survives lost executors, and tells the
    planner its true size, so only a small enough table is broadcast in later joins.
    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
