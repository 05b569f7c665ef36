"""Packing tokenized documents into training sequences, planned on a histogram of lengths.

Only lengths matter for packing, and there are at most as many as a sequence has tokens.
Best fit runs on how often each length occurs and yields ranges of slots; documents then
take the slots of their length in the order of their rank among equals.
"""

from __future__ import annotations

import heapq
import re
import zlib
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring.llm.storage import stored

CAPACITY = 2048
SALTS, RANKED = 64, 1_000_000  # parts in which pieces of one length are ranked: at least so many, and one for so many pieces

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPECIAL = "<|endoftext|>"  # a text that holds it gets its single id

#: White space so long that the search for its end would overflow the splitter's stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{500000,}")


@cache
def load_tokenizer(path: str) -> Callable[[str], list[int]]:
    """The encoder of a byte-level BPE, from its rank file: a base64 token and its id per line.

    The vocabulary's special token is not in that file; its id follows the ranks.
    """
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    split, whole = (partial(tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)}).encode, allowed_special="all")
                    for pattern in (SPLIT, "(?s:.+)"))

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 500_000 else ():
            end = run.end() - (run.end() < len(text))  # the last space belongs to the next word
            ids += split(text[at:run.start()]) + whole(text[run.start():end])
            at = end
        return ids + split(text[at:])

    return encode


def _pieces(path: str, capacity: int, end_id: int, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.iloc[at:at + 256], []
                for doc_id, value in zip(part.doc_id, part._text, strict=True):
                    ids = np.array([*encode(value or ""), end_id], "<u4")
                    head = len(ids) % capacity or capacity
                    starts = [0, *range(head, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                        octets = ids[a:b].tobytes()
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(octets), octets if with_ids else None))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"]).astype({"doc_id": "Int64"})
                yield out if with_ids else out.drop(columns="ids")

    return cut


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, on ``counts`` of lengths.

    Returns (length, first rank, end rank, items per sequence, first sequence, offset).  The
    item of a length with rank r in that range goes to sequence ``first + (r - first rank) //
    items``, as its ``(r - first rank) % items``-th from the offset on.  Sequences with equal
    room are handled as one range, so the work does not depend on how many documents there are.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of (first sequence, number)
    order: list[int] = []  # the free sizes in use, as a heap
    slots, opened = [], 0

    def leave(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in room:
                room[free] = []
                heapq.heappush(order, free)
            room[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        later = []
        while rank < end:
            while order and order[0] < length:
                later.append(heapq.heappop(order))
            if order:
                free = order[0]
                first, number = room[free].pop()
                if not room[free]:
                    del room[free]
                    heapq.heappop(order)
            else:
                free, first, number = capacity, opened, -(-(end - rank) // (capacity // length))
                opened += number
            each = free // length
            full = min(number, (end - rank) // each)
            if full:
                slots.append((length, rank, rank + full * each, each, first, capacity - free))
                rank += full * each
                leave(free - each * length, first, full)
            if full < number and (rest := end - rank):
                slots.append((length, rank, end, rest, first + full, capacity - free))
                rank = end
                leave(free - rest * length, first + full, 1)
                full += 1
            leave(free, first + full, number - full)
        for free in later:
            heapq.heappush(order, free)
    return slots


def pack(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY, end_id: int = 0,
         with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    A document is its token ids followed by ``end_id``; null and empty texts are just that.
    Longer ones are cut into pieces of ``capacity`` tokens of which the first may be shorter.
    A piece that fills a sequence needs no plan and gets one of its own, with a negative id.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, and with ``with_ids`` the ids as little-endian 32-bit
    numbers.  ``tokenizer`` is a BPE rank file that executors can read.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("_text")).mapInPandas(_pieces(tokenizer, capacity, end_id, with_ids), schema)
    pieces = stored(pieces.withColumn("_row_id", F.monotonically_increasing_id()), "token-pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    full = pieces.where(F.col("length") == capacity).select(*columns, (-1 - F.col("_row_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *["ids"] * with_ids)

    rest = pieces.where(F.col("length") < capacity)
    rest = rest.withColumn("_salt", F.pmod(F.xxhash64("_row_id"), F.lit(max(SALTS, rest.count() // RANKED))))
    parts = rest.groupBy("length", "_salt").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.withColumn("_before", F.coalesce(before, F.lit(0))), "length-histogram")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most one row per length
    slots = stored(docs.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "length long, _from long, _to long, _each long, _first long, _at long").coalesce(1), "slots")

    among = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("_row_id"))
    ranked = rest.withColumn("_row", among).join(parts.drop("count"), ["length", "_salt"]).withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    nth = F.col("_rank") - F.col("_from")
    return full.unionByName(
        ranked.join(slots, "length").where("_rank >= _from AND _rank < _to")
        .select(*columns,
                (F.col("_first") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                (F.col("_at") + F.pmod(nth, F.col("_each")) * F.col("length")).alias("offset"), *["ids"] * with_ids)
    )
