"""Near-duplicate vectors within a label, through an inverted multi-index.

Vectors are cut in halves and each half gets its own small codebook, so that pairs of
codewords form a grid of cells.  Every vector lives in its nearest cell.  As a query it
visits cells in the order of their summed distance until the target recall is reached, and
is compared exactly with what lives there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.llm.components import connected_components
from moodring.llm.storage import stored

SAMPLE = 20_000  # vectors that the codebooks and the stopping distance are fitted on, at most
CELL = 512  # vectors that a cell is planned for
BLOCK = 2048  # vectors on either side of one comparison


@dataclass
class MultiIndex:
    """Two codebooks, and the excess distance up to which a query visits cells."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their codewords."""
        cut = self.books[0].shape[1]
        halves = vectors[:, :cut], vectors[:, cut:]
        return [(h**2).sum(1)[:, None] - 2 * h @ b.T + (b**2).sum(1) for h, b in zip(halves, self.books, strict=True)]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Cells by growing summed distance, up to ``reach`` beyond the nearest one.

        Each half's codewords are walked in sorted order; a row of the grid ends as soon as
        its sum passes the limit, so only visited cells are listed.
        """
        out = []
        for first, second in zip(*self.distances(vectors), strict=True):
            rows, columns = first.argsort(), second.argsort()
            limit = first[rows[0]] + second[columns[0]] + self.reach
            ends = np.searchsorted(second[columns], limit - first[rows], side="right")
            cells = np.concatenate([r * len(second) + columns[:end] for r, end in zip(rows, ends, strict=True) if end])
            sums = np.concatenate([first[r] + second[columns[:end]] for r, end in zip(rows, ends, strict=True) if end])
            out.append(cells[sums.argsort(kind="stable")])
        return out


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    points = np.unique(points, axis=0)
    book = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(10):
        nearest = ((book**2).sum(1) - 2 * points @ book.T).argmin(1)
        book = np.stack([points[nearest == k].mean(0) if (nearest == k).any() else book[k] for k in range(len(book))])
    return book


def fit_index(sample: np.ndarray, cells_per_half: int, threshold: float, recall: float) -> MultiIndex:
    """Fit codebooks on unit vectors, and the reach on neighbours made at the threshold.

    Each sample vector gets a random neighbour whose cosine is just the threshold.  The reach
    is the excess distance within which the share ``recall`` of them have their home cell.
    """
    rng = np.random.default_rng(7)
    cut = max(1, sample.shape[1] // 2)
    index = MultiIndex((_codebook(sample[:, :cut], cells_per_half, rng), _codebook(sample[:, cut:], cells_per_half, rng)), 0.0)
    noise = rng.normal(size=sample.shape)
    noise -= (noise * sample).sum(1)[:, None] * sample
    length = np.linalg.norm(noise, axis=1)
    near = threshold * sample + sqrt(1 - threshold**2) * noise / np.where(length > 0, length, 1)[:, None]
    first, second = index.distances(sample)
    at = index.home(near)
    rows = np.arange(len(sample))
    excess = first[rows, at // len(index.books[1])] + second[rows, at % len(index.books[1])] - first.min(1) - second.min(1)
    index.reach = float(np.quantile(excess, recall, method="higher")) + 1e-9
    return index


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack([np.asarray(v, np.float64) for v in vectors])
    matrix /= np.abs(matrix).max(1)[:, None]
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors of another length than the index, cut or filled with zeros."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _assigner(index: MultiIndex) -> Callable:
    width = sum(b.shape[1] for b in index.books)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch.embedding.map(len)):
                vectors = _fitted(_unit(part.embedding), width)
                yield part.assign(home=index.home(vectors), visits=index.visits(vectors))

    return assign


def _comparer(threshold: float) -> Callable:
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of one block: how many each query has, and which vectors they join."""
        here, queries = block[~block.is_query], block[block.is_query]
        if here.empty or queries.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        linked = _unit(queries.embedding) @ _unit(here.embedding).T >= threshold
        linked &= queries.node.to_numpy()[:, None] != here.node.to_numpy()
        links = linked @ here.copies.to_numpy()
        nodes = np.concatenate([queries.node, here.node])
        names, place = np.unique(nodes.astype(str), return_inverse=True)
        q, h = place[: len(queries)].copy(), place[len(queries):].copy()
        while True:  # the least name spreads through the block
            new_h = np.minimum(h, np.where(linked, q[:, None], len(names)).min(0))
            new_q = np.minimum(q, np.where(linked, new_h, len(names)).min(1))
            if (new_h == h).all() and (new_q == q).all():
                break
            q, h = new_q, new_h
        out = pd.DataFrame({"node": nodes, "links": np.concatenate([links, np.zeros(len(here), np.int64)]), "root": names[np.concatenate([q, h])]})
        return out[(out.links > 0) | (out.node != out.root)]

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.9999) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors of equal, non-null label are linked at a cosine of at least ``threshold`` in
    double precision.  Null, empty and zero vectors, those with null or non-finite
    components, and vectors of different lengths link with nothing.  Equal vectors are
    compared once and counted as often as they occur.  ``component_id`` is the smallest
    ``vec_id`` reachable by links.  A cell of any size is compared in blocks.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = (
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.concat_ws(":", F.coalesce("least", F.lit(0)), F.hex(F.xxhash64("label", "embedding"))))
    )
    classes = stored(classes, "vector-classes")
    total = classes.count()
    picked = classes.select("embedding").where(F.rand(7) < 1.5 * SAMPLE / max(total, 1)).limit(SAMPLE).toPandas() if total else None
    if picked is None or picked.empty:
        picked = classes.select("embedding").limit(SAMPLE).toPandas()
    if picked.empty:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = int(picked.embedding.map(len).mode()[0])
    index = fit_index(_unit(picked.embedding[picked.embedding.map(len) == width]), max(2, ceil(sqrt(total / CELL))), threshold, recall)

    assigned = stored(classes.select("label", "node", "copies", "embedding").mapInPandas(
        _assigner(index), "label int, node string, copies long, embedding array<float>, home long, visits array<long>"), "vector-cells")
    cell = ["label", F.size("embedding").alias("width")]
    here = assigned.select(*cell, F.col("home").alias("cell"), "node", "copies", "embedding", F.lit(False).alias("is_query"))
    queries = assigned.select(*cell, F.explode("visits").alias("cell"), "node", "copies", "embedding", F.lit(True).alias("is_query"))
    key = ["label", "width", "cell"]
    blocks = lambda is_query: F.ceil(F.sum(F.when(F.col("is_query") == is_query, 1).otherwise(0)) / BLOCK).alias(f"blocks_{is_query}".lower())
    keyed = lambda side: side.select(*key, "is_query")
    sizes = stored(keyed(here).unionByName(keyed(queries)).groupBy(*key).agg(blocks(True), blocks(False)).where("blocks_true > 0 and blocks_false > 0"), "cell-sizes")
    split = lambda side, own, other: (
        side.join(sizes, key).withColumn(own, F.pmod(F.xxhash64("node"), F.col(f"blocks_{own}")))
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"blocks_{other}") - 1))))
    dealt = split(here, "false", "true").unionByName(split(queries, "true", "false"))
    found = stored(dealt.select(*key, "true", "false", "node", "copies", "embedding", "is_query")
                   .groupBy(*key, "true", "false").applyInPandas(_comparer(threshold), "node string, links long, root string"), "vector-links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (classes.join(counted, "node", "left").join(roots, "node", "left")
              .select("label", "embedding", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
    placed = stored(placed, "vector-roots")
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    result = rows.join(placed.join(named, "root").drop("root", "least"), ["label", "embedding"], "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
