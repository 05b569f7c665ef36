"""Language identification with a linear-chain conditional random field over words.

Each word gets evidence for every language from its affixes, character n-grams and the
languages whose lexicon holds it.  Learned transitions tie neighbouring words together, and
forward-backward gives every word its language probabilities, so text that switches between
languages is labelled word by word.  A document's language is the one with most of it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.llm.storage import stored

SAMPLE = 1_200  # documents learned from, about, dealt evenly over the languages; each is read whole
FRAGMENT = 12  # words of the pieces that learning deals anew into chains
CHAIN = 64  # words worked on together; what a longer text tells is carried from one chain to the next
NEVER = -1e4  # log weight of what cannot be
HASHED = 1 << 15  # feature weights
GATHERED = 1 << 18  # characters, about, whose weights are summed up at once

_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def core(word: str) -> str:
    """The lower-cased word without what surrounds its letters; empty if it has none."""
    if not word.isalpha():
        word = _EDGES.sub("", word)
    return word.lower() if any(map(str.isalpha, word)) else ""


class Hashes(dict):
    """Feature name to weight row; names seen before are looked up, up to a limit."""

    LIMIT = 500_000

    def __missing__(self, name: str) -> int:
        row = zlib.crc32(name.encode("utf-8", "replace")) % HASHED
        if len(self) < self.LIMIT:
            self[name] = row
        return row


_hashes = Hashes()


def features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Hashed lexicon language, affixes and all 2- and 3-grams of a word, however long it is."""
    marked = f"^{word}$"
    names = (f"l{lexicon.get(word)}", f"p{word[:2]}", f"p{word[:3]}", f"s{word[-2:]}", f"s{word[-3:]}")
    return [*map(_hashes.__getitem__, chain(names, map("".join, zip(marked, marked[1:])), map("".join, zip(marked, marked[1:], marked[2:]))))]


def joined(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of several words in one array, where each word's start, and how many it has."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.fromiter(chain.from_iterable(rows), np.int32, sizes.sum()), sizes.cumsum() - sizes, sizes


def forward_backward(evidence: np.ndarray, moves: np.ndarray, with_pairs: bool = False,
                     before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray | None]:
    """Word probabilities, and on demand those of neighbouring pairs, of chains with the given log evidence.

    ``evidence`` is chains x words x languages; ``moves`` are log weights of transitions.
    ``before`` and ``after`` weigh the languages of each chain's first and last word by the
    text around the chain.
    """
    heat = np.exp(evidence - evidence.max(2, keepdims=True))
    step, length = np.exp(moves - moves.max()), evidence.shape[1]
    ahead, behind = np.empty_like(heat), np.empty_like(heat)
    ahead[:, 0], behind[:, -1] = heat[:, 0] * before, after
    ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        ahead[:, t] = ahead[:, t - 1] @ step * heat[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        behind[:, t] = (behind[:, t + 1] * heat[:, t + 1]) @ step.T
        behind[:, t] /= behind[:, t].sum(1, keepdims=True)
    words = ahead * behind
    words /= words.sum(2, keepdims=True)
    if not with_pairs:
        return words, None
    pairs = np.einsum("cti,ij,ctj->ctij", ahead[:, :-1], step, heat[:, 1:] * behind[:, 1:], optimize=True)
    return words, pairs / pairs.sum((2, 3), keepdims=True)


def chain_products(evidence: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """For every language of a chain's first word and of its last, the weight of all paths between, up to a factor a chain."""
    heat = np.exp(evidence - evidence.max(2, keepdims=True))
    step, size = np.exp(moves - moves.max()), heat.shape[2]
    paths = heat[:, 0, :, None] * np.eye(size, dtype=heat.dtype)
    for t in range(1, heat.shape[1]):
        paths = (paths.reshape(-1, size) @ step).reshape(paths.shape) * heat[:, t, None]
        if t % 4 == 0:
            paths /= paths.sum((1, 2), keepdims=True)
    return paths / paths.sum((1, 2), keepdims=True)


def carry(products: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of a text tells about the first and the last word of each of its chains."""
    step = np.exp(moves - moves.max())
    before, after = np.ones(products.shape[:2], products.dtype), np.ones(products.shape[:2], products.dtype)
    onward, back = products @ step, step @ products
    for c in range(1, len(products)):
        before[c] = before[c - 1] @ onward[c - 1]
        before[c] /= before[c].sum()
    for c in range(len(products) - 2, -1, -1):
        after[c] = back[c + 1] @ after[c + 1]
        after[c] /= after[c].sum()
    return before, after


@dataclass
class LanguageField:
    """Languages, lexicon, feature weights and transition weights."""

    names: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        """Summed feature weights of each word."""
        found, rows, held = [], [], 0
        for i, word in enumerate(words, 1):
            rows.append(features(word, self.lexicon))
            held += len(word)
            if held > GATHERED or i == len(words):
                used, starts, _ = joined(rows)
                found.append(np.add.reduceat(self.weights[used], starts))
                rows, held = [], 0
        return np.concatenate(found)


def fit_field(fragments: list[tuple[str, list[str]]], epochs: int = 4) -> LanguageField:
    """Learn from (language, words) fragments.

    Fragments of different documents are joined into chains, so the transitions learn how
    often languages change.  Steps follow the gradient of the chains' likelihood (Adagrad).
    """
    names = sorted({language for language, _ in fragments})
    size = len(names)
    counts: dict[str, Counter] = {}
    for language, words in fragments:
        for word in set(words):
            counts.setdefault(word, Counter())[names.index(language)] += 1
    lexicon = {w: c.most_common(1)[0][0] for w, c in counts.items() if c.total() >= 5 and c.most_common(1)[0][1] >= 0.8 * c.total()}
    field = LanguageField(names, lexicon, np.zeros((HASHED, size), np.float32), np.zeros((size, size), np.float32))
    rng = np.random.default_rng(3)
    known = {w: features(w, lexicon) for w in counts}
    spent, spent_moves = np.full_like(field.weights, 1e-2), np.full_like(field.moves, 1.0)
    for _ in range(epochs):
        order = rng.permutation(len(fragments))
        words = [known[w] for i in order for w in fragments[i][1]]
        truth = np.array([names.index(fragments[i][0]) for i in order for _ in fragments[i][1]])
        chains = len(words) // CHAIN
        truth = truth[: chains * CHAIN].reshape(chains, CHAIN)
        for at in range(0, chains, 16):
            right = np.eye(size, dtype=np.float32)[truth[at:at + 16]]
            used, starts, sizes = joined(words[at * CHAIN:(at + len(right)) * CHAIN])
            got, pairs = forward_backward(np.add.reduceat(field.weights[used], starts).reshape(right.shape), field.moves, with_pairs=True)
            slope = np.zeros_like(field.weights)
            np.add.at(slope, used, np.repeat((right - got).reshape(-1, size), sizes, axis=0))
            spent += slope**2
            field.weights += 0.2 * slope / np.sqrt(spent)
            slope_moves = np.einsum("cti,ctj->ij", right[:, :-1], right[:, 1:]) - pairs.sum((0, 1))
            spent_moves += slope_moves**2
            field.moves += 0.2 * slope_moves / np.sqrt(spent_moves)
    return field


class Labeller:
    """Labels texts with a field, keeping the evidence of words seen before."""

    LIMIT = 400_000

    def __init__(self, field: LanguageField) -> None:
        """Behind the last word of a text comes its end, a state of its own that fills the last chain."""
        self.field = field
        self.moves = np.pad(field.moves, (0, 1), constant_values=NEVER)
        self.moves[:, -1] = field.moves.max()
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}  # words as written, by their core's row
        self.rows: dict[str, int] = {"": 1}  # a word without letters; row 0 is the end
        self.table = np.zeros((1 << 16, len(self.field.names) + 1), np.float32)
        self.table[0, :-1] = self.table[1, -1] = NEVER

    def _learn(self, words: list[str]) -> None:
        cores = [core(w) for w in words]
        fresh = [*{*cores} - self.rows.keys()]
        start = len(self.rows) + 1
        if start + len(fresh) > len(self.table):
            grown = np.zeros((2 * (start + len(fresh)), self.table.shape[1]), np.float32)
            grown[:start] = self.table[:start]
            self.table = grown
        for at in range(0, len(fresh), 4096):
            part = fresh[at:at + 4096]
            self.table[start + at:start + at + len(part)] = np.pad(self.field.evidence(part), ((0, 0), (0, 1)), constant_values=NEVER)
        self.rows.update(zip(fresh, range(start, start + len(fresh)), strict=True))
        self.seen.update((word, self.rows[own]) for word, own in zip(words, cores, strict=True))

    def word_probabilities(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text: each word's language probabilities, and which words have letters."""
        if len(self.seen) > self.LIMIT:
            self._forget()
        split = [text.split() for text in texts]
        self._learn([*set().union(*split) - self.seen.keys()])
        lengths = [-(-len(words) // CHAIN) * CHAIN for words in split]
        ids = np.zeros(sum(lengths), np.int32)
        starts = np.cumsum([0, *lengths])
        for start, words in zip(starts, split, strict=False):
            ids[start:start + len(words)] = np.fromiter(map(self.seen.__getitem__, words), np.int32, len(words))
        chains = ids.reshape(-1, CHAIN)
        before, after = np.ones((2, len(chains), len(self.moves)), np.float32)
        long = [(a // CHAIN, b // CHAIN) for a, b in zip(starts, starts[1:], strict=False) if b - a > CHAIN]
        linked = np.concatenate([np.arange(a, b) for a, b in long]) if long else np.zeros(0, int)
        products = np.empty((len(linked), *self.moves.shape), np.float32)
        for at in range(0, len(linked), 1024):
            products[at:at + 1024] = chain_products(self.table[chains[linked[at:at + 1024]]], self.moves)
        at = 0
        for a, b in long:
            before[a:b], after[a:b] = carry(products[at:at + b - a], self.moves)
            at += b - a
        found = np.empty((*chains.shape, len(self.field.names)), np.float32)
        for at in range(0, len(chains), 1024):
            part = slice(at, at + 1024)
            found[part] = forward_backward(self.table[chains[part]], self.moves, before=before[part], after=after[part])[0][..., :-1]
        found = found.reshape(-1, found.shape[2])
        return [(found[s:s + len(w)], ids[s:s + len(w)] > 1) for s, w in zip(starts, split, strict=False)]

    def languages(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's main language and its share of the words; ``und`` and 0 without letters."""
        out = []
        for at in range(0, len(texts), 128):
            for found, letters in self.word_probabilities([t or "" for t in texts[at:at + 128]]):
                share = found[letters].mean(0) if letters.any() else None
                out.append(("und", 0.0) if share is None else (self.field.names[share.argmax()], min(1.0, float(share.max()))))
        return out


def _fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for lang, text in zip(batch.lang, batch._text, strict=True):
            words = [w for w in map(core, text.split()) if w]
            rows += [(lang, words[start:start + FRAGMENT]) for start in range(0, len(words), FRAGMENT)]
        yield pd.DataFrame(rows, columns=["lang", "words"])


def fit_languages(docs: DataFrame, usable: Column, text: str = "text") -> LanguageField | None:
    """Learn from text and ``lang`` of about ``SAMPLE`` of the usable documents; None if there are none."""
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = stored(rows.groupBy("lang").count(), "language-counts")
    shares = counts.select("lang", (F.lit(SAMPLE / max(counts.count(), 1)) / F.col("count")).alias("share"))
    picked = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = rows.join(shares, "lang").where(picked).select("lang", F.col(text).alias("_text"))
    found = sample.mapInPandas(_fragments, "lang string, words array<string>").toPandas()
    found = found[found.words.map(len) > 0].sort_values(["lang", "words"], key=lambda c: c.map(lambda v: v if isinstance(v, str) else " ".join(v)))
    return fit_field([(lang, list(words)) for lang, words in zip(found.lang, found.words, strict=True)]) if len(found) else None


def identify_languages(docs: DataFrame, field: LanguageField | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the text alone; ``und`` and 0 for null texts and those without letters."""

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(field)
        for batch in batches:
            yield pd.DataFrame(labeller.languages([*batch]), columns=["lang_pred", "score"])

    if field is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    found = F.pandas_udf(label, "lang_pred string, score double")
    return docs.withColumn("_found", found(F.col(text))).withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
