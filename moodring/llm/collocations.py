"""Phrases whose words occur together far more often than apart, by the stripes pattern.

A stripe belongs to a prefix and counts the words that follow it.  Stripes are built level by
level: those of the empty prefix count the words themselves, those of a word count pairs, and
so on.  Tasks count their own texts first, then stripes are merged element by element; an
element is a row, so the stripe of a very common prefix spreads over many tasks.  One merged
level holds a phrase's extensions, the totals of its prefix, and the most frequent longer
phrase on either side.  A phrase is only counted where both of its shorter parts are frequent.

Elements are counted by a 64-bit hash of language and phrase.  With each count comes one block
of text that holds the phrase, and that block alone tells its prefix and last word afterwards:
a frequent phrase occurs in nearly every block, and would otherwise be sent by all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.llm.storage import stored

LONGEST = 5
FILTER_BITS = 26  # of a map that tells which phrases may be frequent: 8 MB at any corpus size
TOKENS = 1 << 18  # words, about, that are counted at once
TEXTS, COUNTED = 500, 16  # rows that a worker is sent at once: texts, and then rows of so many words each

#: Ends of pieces all become full stops, tabs become spaces.
_PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"." * 10 + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Codes(dict):
    """Numbers words in the order they are met; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _width(known: int) -> type:
    """The smallest number type for the codes of so many words."""
    return np.uint16 if known <= 1 << 16 else np.uint32


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, the words of many texts as codes in a row, and each word's count: the stripe of the empty prefix."""
    held: dict[str, tuple[Codes, list[np.ndarray]]] = {}
    size = 0

    def rows() -> pd.DataFrame:
        out = []
        for lang, (known, parts) in held.items():
            codes = np.concatenate(parts)
            out.append((lang, codes.astype(_width(len(known))).tobytes(), [w.decode("utf-8", "replace") for w in known], np.bincount(codes, minlength=len(known))))
        held.clear()
        return pd.DataFrame(out, columns=["lang", "codes", "words", "counts"])

    for batch in batches:
        for lang, text in zip(batch.lang, batch.text, strict=True):
            found = text.encode("utf-8", "replace").lower().translate(_PLAIN).replace(b".", b" . ").split()
            known, parts = held.setdefault(lang, (Codes({b".": 0}), []))
            parts.append(np.fromiter(map(known.__getitem__, [*found, b"."]), np.uint32, len(found) + 1))
            size += len(found)
            if size > TOKENS:
                yield rows()
                size = 0
    yield rows()


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases extended by their next words."""
    mixed = (phrases ^ (phrases >> np.uint64(29))) * _MIX + words
    return mixed ^ (mixed >> np.uint64(32))


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The two places of each hash in a frequency map."""
    mixed = hashes * _MIX
    return [(mixed >> np.uint64(64 - FILTER_BITS * i)).astype(np.uint32) & np.uint32((1 << FILTER_BITS) - 1) for i in (1, 2)]


def _marked(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which hashes have both their bits in a frequency map."""
    first, second = (table[slots >> 5] >> (slots & np.uint32(31)) & 1 == 1 for slots in _slots(hashes))
    return first & second


@contextmanager
def _small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Read a few large rows at a time and send workers no more, whatever the session's settings."""
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, str(rows))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def frequency_map(phrases: DataFrame) -> np.ndarray:
    """Two bits for every ``phrase``, or for it and its ``block`` if there is one; others may share them, none is missed."""

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = batch.phrase.to_numpy(np.int64).view(np.uint64)
            if "block" in batch:
                hashes = _longer(hashes, batch.block.to_numpy(np.int64).view(np.uint64))
            slots = np.unique(np.concatenate(_slots(hashes))).astype(np.int64)
            at, first = np.unique(slots >> 5, return_index=True)
            yield pd.DataFrame({"at": at, "bits": np.add.reduceat(1 << (slots & 31), first) if len(at) else []}, dtype=np.int64)

    found = phrases.mapInPandas(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[found["at"]] = found.bits
    return table


def _stripes(length: int, shorter: np.ndarray, owned: np.ndarray | None = None):
    """Count phrases of ``length`` words whose shorter parts are marked, by block.

    With ``owned``, phrases are not counted: those marked there together with the block are
    told apart into their prefix and suffix.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, block, hashes, codes in zip(batch.lang, batch.block, batch.hashes, batch.codes, strict=True):
                codes = np.frombuffer(codes, _width(len(hashes)))
                words, inside = np.asarray(hashes, np.int64).view(np.uint64)[codes], codes != 0
                parts, whole = words, inside
                for size in range(2, length):
                    parts, whole = _longer(parts[:-1], words[size - 1:]), whole[:-1] & inside[size - 1:]
                whole = whole & _marked(parts, shorter)
                at = np.flatnonzero(whole[:-1] & whole[1:])
                phrases = _longer(parts[at], words[at + length - 1])
                if owned is None:
                    found, times = np.unique(phrases, return_counts=True)
                    yield pd.DataFrame({"phrase": found.view(np.int64), "a": times, "block": np.full(len(found), block)})
                    continue
                ours = _marked(_longer(phrases, np.uint64(block)), owned)
                at, (found, first) = at[ours], np.unique(phrases[ours], return_index=True)
                yield pd.DataFrame({"lang": lang, "prefix": parts[at[first]].view(np.int64), "suffix": parts[at[first] + 1].view(np.int64),
                                    "phrase": found.view(np.int64), "block": np.full(len(found), block)})

    return count


def collocations(docs: DataFrame, text: str = "text", min_count: int = 100, subsumed: int = 100, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two to five words, by how much closer they are than chance.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases lie
    within a piece.  ``a`` counts a phrase that occurs ``min_count`` times or more, ``n`` all
    words of the language.  A phrase is cut after its first words into parts that occur ``l``
    and ``r`` times; its ``score`` is 1000 * a * n / (l * r), rounded down, at the cut where
    that is lowest, the first of equals.  A phrase is left out if a longer one around it has at least
    ``subsumed`` percent of its count.  Null texts are empty and a null ``lang`` is ``und``.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    with _small_batches(docs.sparkSession, TEXTS):
        tokens = rows.mapInPandas(_tokens, "lang string, codes binary, words array<string>, counts array<long>")
        tokens = stored(tokens.withColumn("block", F.monotonically_increasing_id()), "phrase-tokens", compression="zstd")
    with _small_batches(docs.sparkSession, COUNTED):
        words = tokens.select("lang", F.inline(F.arrays_zip("words", "counts"))).where("words != '.'").groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("a"))
        words = stored(words, "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    counts = F.array("a")
    levels = [stored(words.where(F.col("a") >= min_count).select(
        "lang", F.xxhash64("lang", "word").alias("phrase"), F.array("word").alias("words"), "a", counts.alias("heads"), counts.alias("tails")), "phrases-1")]
    texts = tokens.select("lang", "block", F.transform("words", lambda word: F.xxhash64("lang", word)).alias("hashes"), "codes")
    for length in range(2, LONGEST + 1):
        shorter = levels[-1]
        marks = frequency_map(shorter.select("phrase"))
        with _small_batches(docs.sparkSession, COUNTED):
            often = texts.mapInPandas(_stripes(length, marks), "phrase long, a long, block long").groupBy("phrase").agg(F.sum("a").alias("a"), F.min("block").alias("block"))
            often = stored(often.where(F.col("a") >= min_count), "frequent-phrases")
        owned = frequency_map(often.select("phrase", "block"))
        merged = texts.mapInPandas(_stripes(length, marks, owned), "lang string, prefix long, suffix long, phrase long, block long").join(often, ["phrase", "block"])
        prefix = shorter.select("lang", F.col("phrase").alias("prefix"), F.col("words").alias("first_words"), "heads")
        suffix = shorter.select("lang", F.col("phrase").alias("suffix"), F.col("words").alias("last_words"), "tails")
        with _small_batches(docs.sparkSession, COUNTED):
            levels.append(stored(merged.join(prefix, ["lang", "prefix"]).join(suffix, ["lang", "suffix"]).select(
                "lang", "prefix", "suffix", "phrase", F.concat("first_words", F.slice("last_words", -1, 1)).alias("words"), "a",
                F.concat("heads", counts).alias("heads"), F.concat("tails", counts).alias("tails")), f"phrases-{length}"))

    kept = None
    for level, longer in zip(levels[1:], [*levels[2:], None], strict=True):
        if longer is not None:
            around = longer.select("lang", F.explode(F.array("prefix", "suffix")).alias("phrase"), F.col("a").alias("longer"))
            level = level.join(around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left").where(
                F.coalesce(100 * F.col("longer") < subsumed * F.col("a"), F.lit(True)))
        level = level.select("lang", "words", "a", "heads", "tails")
        kept = level if kept is None else kept.unionByName(level)

    exact = lambda c: c.cast("decimal(19,0)")
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        F.call_function("div", exact(1000 * F.col("a")) * exact(F.col("n")), exact(F.get("heads", k - 1)) * exact(F.get("tails", F.size("words") - k - 1))).alias("score"),
        k.alias("k"), F.get("heads", k - 1).alias("l"), F.get("tails", F.size("words") - k - 1).alias("r")))
    scored = kept.join(totals, "lang").withColumn("cut", F.array_min(cuts)).select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
