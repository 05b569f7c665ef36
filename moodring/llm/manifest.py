"""A Merkle manifest of a dataset: an append log of tree nodes in postorder.

Every language has a tree over its documents, and the roots of these trees are the leaves of
one more tree on top.  Nodes are logged as soon as they are complete, which is the postorder
of the tree, so a node's position follows from the sizes of the subtrees before it.  Builders
each take an aligned range of nodes, log what they complete, and leave one node to the next
round of builders.  A proof looks up the siblings on the way to the root by their positions.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.llm.storage import stored

ARITY = 8
LEVELS = 4  # that one builder completes: it takes at most ARITY ** LEVELS nodes
DIGEST = 64  # characters of a digest

LOG = "tree string, block long, position long, level int, node long, leaves long, is_root boolean, digest string"
PROVEN = ("tree string, node long, leaves long, doc_id long, digest string, received string, proof string, "
          "subroot string, place long, trees long, root string")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


@cache
def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    return 0 if leaves == 1 else 1 + height(-(-leaves // ARITY))


def position(level: int, node: int, leaves: int) -> int:
    """Place in the log of a node, both from 0, in a tree with so many leaves.

    Before it come all nodes that are complete once its last leaf is there, but for the
    higher ones that this leaf completes as well.
    """
    end = min((node + 1) * ARITY**level, leaves)
    return (sum(-(-end // ARITY**i) for i in range(level + 1))
            + sum((end - 1) // ARITY**i for i in range(level + 1, height(leaves) + 1)) - 1)


def row_digest(*values: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and its text; of null a hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``node``, the rank from 0 within ``tree``, and ``leaves``, the tree's number of rows.

    All rows are sorted together and counted by task, so a tree that holds most of them is
    spread over tasks like any other.
    """
    rows = stored(rows.orderBy("tree", *order).withColumn("id", F.monotonically_increasing_id()), "sorted-leaves").withColumn("part", F.shiftright("id", 33))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    tree = Window.partitionBy("tree")  # one row a task
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves")), "leaf-ranks")
    return rows.join(starts, ["tree", "part"]).withColumn("node", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _block() -> Column:
    return F.floor(F.col("node") / ARITY**LEVELS).alias("block")


def _builder(base: int):
    def build(block: pd.DataFrame) -> pd.DataFrame:
        """Log rows of all nodes that a range of level ``base`` completes, in that order."""
        block = block.sort_values("node")
        tree, number, leaves, first = block.tree[0], block.block[0], int(block.leaves[0]), int(block.node.iloc[0])
        level, nodes = base, [*block.digest]
        rows = [(level, first + i, d) for i, d in enumerate(nodes)] if base == 0 else []
        while level < min(base + LEVELS, height(leaves)):
            nodes = [digest(*nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)]
            first, level = first // ARITY, level + 1
            rows += [(level, first + i, d) for i, d in enumerate(nodes)]
        done = sorted((position(level, node, leaves), level, node, d) for level, node, d in rows)
        return pd.DataFrame([(tree, number, at, level, node, leaves, level == height(leaves), d) for at, level, node, d in done],
                            columns=["tree", "block", "position", "level", "node", "leaves", "is_root", "digest"])

    return build


def write_log(leaves: DataFrame) -> list[DataFrame]:
    """The log of all trees, as one table for each round of builders, from ranked leaves."""
    most = leaves.agg(F.max("leaves")).first()[0] or 1
    log, nodes = [], leaves
    for base in range(0, max(height(most), 1), LEVELS):
        built = nodes.select("tree", _block(), "node", "leaves", "digest").groupBy("tree", "block").applyInPandas(_builder(base), LOG)
        log.append(stored(built, "manifest-log"))
        nodes = log[-1].where(~F.col("is_root") & (F.col("level") == base + LEVELS))
    return log


def _prover(base: int):
    def prove(nodes: pd.DataFrame, log: pd.DataFrame) -> pd.DataFrame:
        """Add to each node its siblings up to the builder's last level, then those above."""
        if nodes.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in PROVEN.split(", ")])
        above, leaves = log[log.position < 0].iloc[0], int(nodes.leaves[0])
        logged = dict(zip(log.position, log.digest, strict=True))

        @cache
        def run(level: int, number: int) -> list[str]:
            end = min((number + 1) * ARITY, -(-leaves // ARITY**level))
            return [logged[position(level, node, leaves)] for node in range(number * ARITY, end)]

        @cache
        def proof(level: int, node: int) -> str:
            if level == min(base + LEVELS, height(leaves)):
                return above.digest
            siblings, own = run(level, node // ARITY), node % ARITY
            return "".join(siblings[:own] + siblings[own + 1:]) + proof(level + 1, node // ARITY)

        return nodes.drop(columns="block").assign(
            proof=[proof(base, int(node)) for node in nodes.node], subroot=above.subroot, place=above.place, trees=above.trees, root=above.root)

    return prove


def prove(leaves: DataFrame, log: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The siblings of every leaf on its way up, as one text of digests in ``proof``.

    ``roots`` says for every tree how its proofs go on above its root.  Rounds are read from
    the last to the first, so each builder's nodes only look up siblings in its own part of
    the log and take over the rest.
    """
    above, found = None, None
    for number in reversed(range(len(log))):
        base = number * LEVELS
        starts = roots.where(F.ceil(F.greatest(_height(), F.lit(1)) / LEVELS) == number + 1).select(
            "tree", F.lit(0).cast("long").alias("block"), "proof", "subroot", "place", "trees", "root")
        above = starts if found is None else starts.unionByName(
            found.select("tree", F.col("node").alias("block"), "proof", "subroot", "place", "trees", "root"))
        known = log[number].select("tree", "block", "position", "digest").unionByName(
            above.withColumnsRenamed({"proof": "digest"}).withColumn("position", F.lit(-1).cast("long")), allowMissingColumns=True)
        nodes = leaves if base == 0 else log[number - 1].where(~F.col("is_root") & (F.col("level") == base))
        if base:  # logged by the builders before
            known = known.unionByName(nodes.select("tree", _block(), "position", "digest"), allowMissingColumns=True)
        empty = F.lit(None)
        payload = [F.col(c) if base == 0 else empty.cast(t).alias(c) for c, t in (("doc_id", "long"), ("received", "string"))]
        found = (nodes.select("tree", _block(), "node", "leaves", "digest", *payload).groupBy("tree", "block")
                 .cogroup(known.groupBy("tree", "block")).applyInPandas(_prover(base), PROVEN))
        if base:
            found = stored(found, "upper-proofs")
    return found


def _height() -> Column:
    """:func:`height` of ``leaves`` as a column."""
    powers = F.array(*(F.lit(ARITY**i).cast("long") for i in range(21)))
    return F.size(F.filter(powers, lambda p: p < F.col("leaves")))


def fold(leaf: str, node: int, leaves: int, proof: str) -> tuple[str, str]:
    """The root that a leaf and its siblings lead to, and the part of the proof above that root."""
    while leaves > 1:
        own = node % ARITY
        others = min(ARITY, leaves - node + own) - 1
        siblings, proof = proof[:others * DIGEST], proof[others * DIGEST:]
        leaf = digest(siblings[:own * DIGEST], leaf, siblings[own * DIGEST:])
        node, leaves = node // ARITY, -(-leaves // ARITY)
    return leaf, proof


def _folded(leaf: pd.Series, node: pd.Series, leaves: pd.Series, place: pd.Series, trees: pd.Series, proof: pd.Series) -> pd.Series:
    roots = []
    for own, at, size, tree, others, siblings in zip(leaf, node, leaves, place, trees, proof, strict=True):
        subroot, rest = fold(own, at, size, siblings)
        roots.append(fold(subroot, tree, others, rest)[0])
    return pd.Series(roots, dtype=object)


def audit(docs: DataFrame, received: str = "text", fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts in column ``received`` against it.

    Documents are the leaves of their language's tree by ``doc_id``, null first, ties by digest;
    a null language has a tree of its own, which comes first.  Returns one row per document:
    ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``proof`` (its siblings up to
    the root, as one text), ``folded_root`` (from the received text and the proof) and
    ``verified``.  An empty table has no root and gives no rows.
    """
    was = [F.col(f"`{c}`") for c in fields]
    now = [F.col(f"`{received if c == 'text' else c}`") for c in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # null sorts first
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(*was).alias("digest"), row_digest(*now).alias("received"))
    leaves = stored(ranked(leaves, ["doc_id", "digest"]), "manifest-leaves")
    log = write_log(leaves)
    subroots = log[0].where("is_root")
    for part in log[1:]:
        subroots = subroots.unionByName(part.where("is_root"))

    tops = ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("leaves").alias("inside"), "digest"), ["of"])
    tops = stored(tops.withColumns({"doc_id": F.lit(None).cast("long"), "received": F.col("of")}), "manifest-trees")
    top_log = write_log(tops)
    root = top_log[-1].where("is_root").first()
    start = docs.sparkSession.createDataFrame(
        [("", root.leaves, "", None, None, None, root.digest)] if root else [], "tree string, leaves long, proof string, subroot string, place long, trees long, root string")
    upper = prove(tops, top_log, start).select(
        F.col("received").alias("tree"), "proof", F.col("digest").alias("subroot"), F.col("node").alias("place"), F.col("leaves").alias("trees"), "root")
    roots = stored(upper.join(tops.select(F.col("of").alias("tree"), F.col("inside").alias("leaves")), "tree"), "manifest-roots")

    folded = F.pandas_udf(_folded, "string")("received", "node", "leaves", "place", "trees", "proof")
    return prove(leaves, log, roots).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
