"""Near-duplicate texts by SimHash, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments.  Two fingerprints with at most two
differing bits agree fully in at least one segment, and differ by at most two bits in the
next.  The binary Golay code (23, 12) is perfect: every 23-bit word lies within three bits
of exactly one codeword.  The codewords of a segment and of its one-bit neighbours therefore
share a member whenever two segments differ by at most two bits.  A fingerprint's keys are
one equal segment with each such codeword of the next one; joining on the keys and checking
the distance finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.llm.components import connected_components
from moodring.llm.storage import stored, unused

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # of the (23, 12) Golay code
MAX_DISTANCE = 2
CROWD = 64  # fingerprints under one key beyond which pairs are not compared one by one

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SPACES = str.maketrans("\t\n\x0b\x0c\r", "     ")


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased word shingles of ``text``; 0 without words."""
    words = [w for w in (text or "").translate(_UPPER).translate(_SPACES).split(" ") if w]
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(" ".join(words), seed)
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fingerprint`` (long, the 64 bits as a signed number) to every row."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle, seed) for t in batch], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text)))


@cache
def _corrections() -> np.ndarray:
    """The error of up to three bits that belongs to each of the 2048 remainders."""
    table = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            table[_remainder(np.array([error]))[0]] = error
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def codewords(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    return (words ^ _corrections()[_remainder(words)]) >> 11


def golay_keys(prints: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; any two with at most two differing bits share one."""
    prints = prints.view(np.uint64)
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    flips = np.array([0, *(1 << b for b in range(23))])
    keys = []
    for i, part in enumerate(parts):
        near = codewords((parts[(i + 1) % 3][:, None] ^ flips).ravel()).reshape(-1, 24)
        keys.append((i << 40) + (part[:, None] << 12) + near)
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most two differing bits.

    Under a key with few fingerprints each pair is compared.  Under a crowded key, however
    large, fingerprints are linked through the words one bit away from them: two of them
    differ by at most two bits exactly if they share such a word, so every word's members
    are linked to its least one.  That takes 65 rows a fingerprint instead of all pairs.
    """

    @F.pandas_udf("array<long>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series(golay_keys(values.to_numpy(np.int64)))

    keyed = stored(prints.select("fingerprint", F.explode(keys_of("fingerprint")).alias("key")), "golay-keys")
    sizes = keyed.groupBy("key").count()
    crowded = stored(sizes.where(F.col("count") > CROWD).select("key"), "crowded-keys")
    sparse = stored(keyed.join(sizes.where(F.col("count").between(2, CROWD)).select("key"), "key"), "sparse-keys")
    a, b = (sparse.select("key", F.col("fingerprint").alias(side)) for side in "ab")
    pairs = a.join(b, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)).select("a", "b")
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    near = (keyed.join(crowded, "key", "left_semi").select("fingerprint").distinct()
            .select("fingerprint", F.explode(flips).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word")))
    least = near.groupBy("word").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(least, "word").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ by at most two bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable by links.  Texts without words have fingerprint 0 and
    are linked like any other.  A component in which every ``doc_id`` is null has none.
    """
    rows = stored(fingerprints(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text")), "_text", shingle, seed).drop("_text"), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(similar_fingerprints(prints.select("fingerprint")))
    placed = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(stored(placed.join(named, "root").select("fingerprint", "root", "component_id"), "fingerprint-components"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", **shingling: int) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay only if their group has no other.  Exact repeats of a row
    are one document.
    """
    own_id, own_hash, number = unused(docs, "_id", "_hash", "_copies")
    found = near_duplicates(docs, text, **shingling)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    chosen = found.groupBy("root").agg(first.alias("first")).select("first.doc_id", "first.text_hash")
    copies = found.groupBy("doc_id", "text_hash").count()
    chosen = stored(
        chosen.alias("c").join(copies.alias("n"), F.col("c.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("c.text_hash") == F.col("n.text_hash")))
        .select(F.col("c.doc_id").alias(own_id), F.col("c.text_hash").alias(own_hash), F.col("count").alias(number)), "kept-documents")
    kept = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64(text) == F.col(own_hash)))
    single = kept.where(F.col(number) == 1).select(docs.columns)
    repeated = kept.where(F.col(number) > 1).dropDuplicates([own_id, own_hash]).select(docs.columns)
    return single.unionByName(repeated)
