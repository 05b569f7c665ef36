"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector.  Its word vector is the sum of the index
vectors seen around it in the whole corpus, so words used alike get alike vectors.  A document
is the mean of its word vectors and the shares of its words' styles, scored by a two-layer
network whose probabilities are calibrated with a temperature.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.llm.storage import stored

SAMPLE = 12_000  # labelled documents that the network is fitted on, about
ACCEPTED = 0.3  # score from which a document counts as good
STEMS, SHAPES, TAILS, WIDTH = 1 << 16, 6, 4, 32  # stem 0 is the gap between documents
WORDS = 1 << 17  # words, about, whose contexts are summed up at once
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


class Buckets(dict):
    """Word to stem, a hash of its lower-cased core, and style: its shape and what follows it."""

    LIMIT = 400_000

    def __missing__(self, word: str) -> tuple[int, int]:
        core = word.strip(PUNCTUATION)
        shape = (0 if not core else 1 if core.islower() else 2 if core.istitle() else 3 if core.isupper() and len(core) > 1
                 else 4 if core.isdigit() else 5)
        tail = word[len(word.rstrip(PUNCTUATION)):] if core else word
        mark = 0 if not tail else 1 if tail in {",", ".", ";", ":", "?", "!"} else 2 if len(tail) == 1 else 3
        self[word] = found = zlib.crc32(core.lower().encode("utf-8", "replace")) % (STEMS - 1) + 1, shape * TAILS + mark
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Stems and styles of a text's words, as two rows."""
        if len(self) > self.LIMIT:
            self.clear()
        words = (text or "").split()
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32, 2 * len(words)).reshape(-1, 2).T


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The fixed random vectors of stems and of styles: two entries of 1 and two of -1 each."""
    rng = np.random.default_rng(11)
    stems, styles = np.zeros((STEMS, WIDTH), np.float32), np.zeros((SHAPES * TAILS, WIDTH), np.float32)
    for table in (stems, styles):
        at = rng.random(table.shape).argsort(1)
        np.put_along_axis(table, at[:, :2], 1, 1)
        np.put_along_axis(table, at[:, 2:4], -1, 1)
    stems[0] = 0
    return stems, styles


def _task_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the index vectors up to two words away, for each stem in a task's texts."""
    (stems, styles), buckets = index_vectors(), Buckets()
    sums = np.zeros(stems.shape, np.int64)
    gap, held, size = np.zeros((2, 2), np.int32), [], 0

    def add() -> None:
        ids, shapes = np.concatenate([gap, *held], 1)
        index = stems[ids] + 2 * styles[shapes] * (ids > 0)[:, None]
        around = np.zeros_like(index)
        for step in (1, 2):
            around[step:] += index[:-step]
            around[:-step] += index[step:]
        order = ids.astype(np.uint16).argsort(kind="stable")
        found, first = np.unique(ids[order], return_index=True)
        sums[found] += np.add.reduceat(around[order], first).astype(np.int64)
        held.clear()

    for batch in batches:
        for text in batch._text:
            held += [buckets.of(text), gap]
            size += held[-2].shape[1]
            if size > WORDS:
                add()
                size = 0
    add()
    used = np.flatnonzero(sums.any(1) & (np.arange(STEMS) > 0))
    yield pd.DataFrame(sums[used], columns=[f"v{i}" for i in range(WIDTH)]).assign(stem=used)


def context_sums(docs: DataFrame, text: str) -> np.ndarray:
    """Each stem's sum of the index vectors around it, over all texts; at most ``STEMS`` rows reach the driver."""
    names = [f"v{i}" for i in range(WIDTH)]
    parts = docs.select(F.col(text).alias("_text")).mapInPandas(_task_sums, ", ".join(f"{c} long" for c in names) + ", stem long")
    found = parts.groupBy("stem").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    sums = np.zeros((STEMS, WIDTH), np.float32)
    sums[found.stem] = found[names]
    return sums


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, shares of styles and of distinct stems, and log length of a document."""
    size = ids.shape[1]
    if not size:
        return np.zeros(WIDTH + SHAPES * TAILS + 2, np.float32)
    styles = np.bincount(ids[1], minlength=SHAPES * TAILS) / size
    return np.concatenate([vectors[ids[0]].mean(0), styles, [len(np.unique(ids[0])) / size, np.log1p(size) / 10]]).astype(np.float32)


@dataclass
class Network:
    """Standardised input, one hidden layer, one output divided by the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 30) -> Network:
    """Fit on four fifths of the rows with Adam, and the temperature on the rest."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(x))
    held, rows = order[: len(x) // 5], order[len(x) // 5:]
    net = Network(x[rows].mean(0), x[rows].std(0) + 1e-3, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.layers]
    step = 0
    for _ in range(epochs):
        rng.shuffle(rows)
        for at in range(0, len(rows), 128):
            take = rows[at:at + 128]
            inputs = (x[take] - net.mean) / net.scale
            before = inputs @ net.layers[0] + net.layers[1]
            active = np.maximum(before, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ net.layers[2] + net.layers[3], -30, 30))) - y[take]) / len(take)
            back = np.outer(error, net.layers[2]) * (before > 0)
            gradients = [inputs.T @ back, back.sum(0), active.T @ error, error.sum(keepdims=True)]
            step += 1
            for layer, (first, second), gradient in zip(net.layers, moments, gradients, strict=True):
                gradient = gradient + 1e-4 * layer
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                layer -= 0.003 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        loss = lambda t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


def held_out(doc_id: Column | str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """True for documents whose CRC-32 of the id's text falls in the held-out fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> Callable[[DataFrame], DataFrame]:
    """Learn from labelled documents outside the held-out fold; returns a function that scores.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  About ``SAMPLE`` of them are used,
    chosen by a hash of their id; the word vectors come from all of ``docs``.  The function adds ``score`` (0 to 1) to any documents from
    their text alone; null and empty texts get the score of a text without words.  Without
    both kinds of labels every score is the share of good ones, or 0.5 with no labels.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    share = SAMPLE / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stored(docs.select("doc_id", F.col(text).alias("_text")).join(stored(chosen, "quality-labels"), "doc_id").select("_text", "_quality").repartition(8), "quality-sample")

    sums = context_sums(docs, text)
    vectors = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1) + 0.5 * index_vectors()[0]

    def pooled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = Buckets()
        for batch in batches:
            yield pd.Series([pool(buckets.of(t), vectors) for t in batch], index=batch.index)

    known = sample.select("_quality", F.pandas_udf(pooled, "array<float>")("_text").alias("x")).toPandas()
    y = known._quality.to_numpy(np.float64)
    network = fit_network(np.stack(known.x), y) if len(set(y)) == 2 else None
    constant = float(y.mean()) if len(y) else 0.5

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in pooled(batches):
            yield pd.Series(network.score(np.stack(x)) if len(x) else [], dtype=float)

    scored = F.pandas_udf(scores, "double")
    return lambda rows: rows.withColumn("score", scored(F.col(text)) if network else F.lit(constant))

