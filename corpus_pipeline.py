"""From raw documents to packed training sequences, in stages that each leave a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.llm import mixing, packing, personal_data, quality_model, simhash
from moodring.llm.queries import tokenizer_path
from moodring.llm.storage import read_corpus, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = quality_model.fit_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return score(docs).where(F.col("score") >= quality_model.ACCEPTED).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data.find_personal_data(docs)
    clean = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to even out the sources, and shuffle."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents, as token ids, in training sequences."""
    return packing.pack(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is written and read by the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
