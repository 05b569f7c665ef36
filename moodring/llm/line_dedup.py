"""Dropping lines that many documents repeat, with levelled runs of line hashes.

An index of lines grows batch by batch.  Every run is a table of line hashes, bucketed and
sorted by hash, so a new batch meets it in a merge join that shuffles only the batch.  Lines
that a run already knows to be repeated are taken out of the batch by an anti-join; the rest
becomes a run of its own.  Once a level holds enough runs they are merged into one run of
the next level, so a batch never meets more than a few runs a level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.llm.storage import stored
from moodring.session import fresh_dir

RUNS = 4  # runs of one level that are merged into one of the next
BATCHES = 6
SALTS = 32  # parts in which the documents that hold one line are looked up


@dataclass
class Run:
    """One written run: ``line`` (hash), ``docs`` that hold it and the ``last`` of them.

    ``bucketed`` is for joins.  Unions read the same files as ``plain`` ones, since Spark 4.1
    aggregates a union of bucketed tables without bringing equal keys together.
    """

    bucketed: DataFrame
    plain: DataFrame


@dataclass
class LineRuns:
    """Runs by level.

    A line is settled once one run counts ``min_docs`` documents; later batches leave it out.
    """

    min_docs: int
    levels: list[list[Run]] = field(default_factory=list)

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch that no run has settled yet."""
        for run in (run for level in self.levels for run in level):
            batch = batch.join(run.bucketed.where(F.col("docs") >= self.min_docs), "line", "left_anti")
        self._place(_sorted_run(batch), 0)

    def _place(self, run: Run, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS:
            merged = _sorted_run(_merged(self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def repeated(self) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold, and the last of these documents."""
        return _merged([run for level in self.levels for run in level]).where(F.col("docs") >= self.min_docs).select("line", "last")


def _merged(runs: list[Run]) -> DataFrame:
    return reduce(DataFrame.unionByName, (run.plain for run in runs)).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def _sorted_run(lines: DataFrame) -> Run:
    """Write a run to the shared folder, in buckets of hashes that are each sorted."""
    spark = lines.sparkSession
    buckets, name, path = int(spark.conf.get("spark.sql.shuffle.partitions")), f"line_run_{uuid.uuid4().hex}", fresh_dir(spark, "line-run")
    (lines.repartition(buckets, "line").write.bucketBy(buckets, "line").sortBy("line")
     .option("path", path).saveAsTable(name))
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # leaves the files, and the frame knows its buckets
    return Run(bucketed, spark.read.schema(lines.schema).parquet(path))


def _places(min_chars: int):
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hash of every long enough line of each text, and the numbers of the lines equal to it."""
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch.doc_id, batch.text_hash, batch.text, strict=True):
                found: dict[bytes, list[int]] = {}
                for number, line in enumerate((text or "").encode("utf-8", "replace").lower().split(b"\n")):  # bytes: only A-Z change
                    line = line.strip()
                    if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
                        found.setdefault(line, []).append(number)
                rows += [(doc_id, text_hash, xxhash.xxh3_128_digest(line), numbers) for line, numbers in found.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "line", "places"]).astype({"doc_id": "Int64"})

    return places


def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, places in zip(texts, dropped, strict=True):
        lines, gone = (text or "").split("\n"), set() if places is None else {*places}
        rows.append(("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text, len(lines), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_chars: int = 40, min_docs: int = 5, batches: int = BATCHES) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the one with the largest ``doc_id``.

    Lines are compared without white space at their ends and with A-Z in lower case; shorter
    ones than ``min_chars`` code points always stay.  Documents enter the index from the
    largest ``doc_id`` down, so the document that keeps a line is known when it settles.
    Every row counts as a document.  Rows that share the largest ``doc_id`` all keep the line;
    rows without one come last and keep a line only if no other holds it.  Null and empty
    texts are one empty line and stay as they are.  Adds, or replaces, ``n_lines`` (before
    dropping) and ``n_dropped``; all rows and other columns stay.
    """
    doc_id, text_hash = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")
    lines = docs.select(doc_id, text_hash, F.col(text).alias("text")).mapInPandas(
        _places(min_chars), "doc_id long, text_hash long, line binary, places array<int>")
    lines = stored(lines, "line-places")

    runs = LineRuns(min_docs)
    cuts = sorted({int(c) for c in lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)}, reverse=True)
    for low, high in zip([*cuts, None], [None, *cuts], strict=True):
        inside = F.lit(True) if high is None else F.coalesce(F.col("doc_id") < high, F.lit(True))
        inside &= F.lit(True) if low is None else F.coalesce(F.col("doc_id") >= low, F.lit(False))
        runs.add(lines.where(inside).groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last")))

    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    repeated = stored(runs.repeated(), "repeated-lines").withColumn("salt", F.explode(salts))
    dropped = (
        lines.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SALTS)).cast("int")).join(repeated, ["line", "salt"])
        .where(F.coalesce(F.col("doc_id") < F.col("last"), F.col("last").isNotNull()))
        .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("places")).alias("dropped"))
    )
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), doc_id, text_hash, F.col(text).alias("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.text_hash") == F.col("p.text_hash"))
    cut = rows.join(stored(dropped, "dropped-lines").alias("p"), same, "left").select(
        "row", F.pandas_udf(_without, "text string, n_lines long, n_dropped long")("text", "dropped").alias("cut"))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cut.select(*(F.col("cut.text" if c == text else f"row.`{c}`").alias(c) for c in others), "cut.n_lines", "cut.n_dropped")
