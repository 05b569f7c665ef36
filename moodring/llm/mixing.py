"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.llm.storage import stored, unused


def _cumulative(rate: Column) -> Column:
    """Poisson probabilities P(X <= k) for k = 0, 1, ... far into the tail."""
    steps = F.sequence(F.lit(1), (rate + 12 * F.sqrt(rate) + 30).cast("int"))
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.aggregate(steps, start, add, lambda state: state["all"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                size: float = 1.0, seed: int = 0, text: str = "text") -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    ``weights`` gives the relative share of each source in the output; sources without one are
    left out.  Without weights a source's share is proportional to its number of documents to
    the power ``smoothing``, which lifts small sources.  The output has about ``size`` times
    the input's documents.  A source's repetition rate is the mean of a Poisson distribution.
    Each document's number of copies inverts it at a uniform number hashed from its id, its
    text and ``seed``, so a rerun gives the same copies.  A null source is a source of its own,
    named ``""`` in ``weights``.  Adds ``copy``, from 1, or replaces a column of that name.
    """
    name = F.coalesce(F.col("source"), F.lit(""))
    sources = docs.groupBy(name.alias("_source")).count()
    if weights is None:
        share = F.pow("count", F.lit(float(smoothing)))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        share = F.coalesce(F.create_map(*pairs)[F.col("_source")] if pairs else F.lit(0.0), F.lit(0.0)).cast("double")
    sources = stored(sources.withColumn("share", share).where("share > 0"), "source-shares")
    all_shares = sources.agg(F.sum("share")).first()[0] or 1.0
    everything = docs.count()
    rates = stored(
        sources.select("_source", _cumulative(F.col("share") / F.lit(all_shares) * F.lit(size * everything) / F.col("count")).alias("_upto")),
        "source-rates")
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) / F.lit(float(1 << 53))
    of, upto, at, copies, place = unused(docs, "_source", "_upto", "_drawn", "_copies", "_place")
    rates = rates.withColumnsRenamed({"_source": of, "_upto": upto})
    repeated = (
        docs.withColumns({of: name, at: drawn}).join(rates, of)
        .withColumn(copies, F.size(F.filter(upto, lambda p: p <= F.col(at)))).where(F.col(copies) > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(copies))))
        .withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", "copy", at))
    )
    return repeated.repartition(place).sortWithinPartitions(place).select(*(c for c in docs.columns if c != "copy"), "copy")
