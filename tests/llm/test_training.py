"""Mixing, packing and the two learned models."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodring.llm import language_model, mixing, packing, quality_model


def test_sources_reach_their_weights_and_runs_agree(spark):
    docs = spark.range(12000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") < 9000, "big").when(F.col("id") < 11000, "small").alias("source"), F.lit(1).alias("copy"), F.lit("x").alias("_upto"), F.lit("x").alias("_source"))
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 2, "": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(3000, rel=0.1) and counts["small"] == pytest.approx(6000, rel=0.1) and counts[None] == pytest.approx(3000, rel=0.1)
    assert mixed.where("_upto = 'x' AND _source = 'x'").count() == mixed.count()
    assert mixed.exceptAll(mixing.mix_sources(docs, {"big": 1, "small": 2, "": 1})).count() == 0
    assert mixing.mix_sources(docs, {}).count() == mixing.mix_sources(docs.limit(0)).count() == 0


def test_plan_is_best_fit_decreasing():
    rng = random.Random(5)
    for _ in range(100):
        counts = {length: rng.randint(1, 40) for length in rng.sample(range(1, 65), rng.randint(1, 30))}
        used: dict[int, list] = {}
        for length, start, end, each, first, offset in packing.plan_slots(counts, 64):
            for rank in range(start, end):
                used.setdefault(first + (rank - start) // each, []).append((offset + (rank - start) % each * length, length))
        for places in used.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 64
        rooms: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [i for i, room in enumerate(rooms) if room >= length]
                if fitting:
                    rooms[min(fitting, key=rooms.__getitem__)] -= length
                else:
                    rooms.append(64 - length)
        assert len(used) == len(rooms)


def test_packed_ids_equal_the_tokenizer_and_leave_no_gaps(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [None, "", "a  b \n c", "it's über", "word " * 300, "x" * 500, "a <|endoftext|> b<|endoftext|>"] + ["same"] * 40
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=64, with_ids=True).toPandas()
    for doc_id, text in enumerate(texts):
        pieces = rows[rows.doc_id == doc_id].sort_values("piece")
        octets = b"".join(pieces.ids)
        ids = [int.from_bytes(octets[i:i + 4], "little") for i in range(0, len(octets), 4)]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(pieces.length[1:] == 64)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_full_pieces_and_repeated_rows_get_places_of_their_own(spark, monkeypatch):
    """One length holds most pieces, all rows are alike, and the parts they are ranked in grow with them."""
    monkeypatch.setattr(packing, "SALTS", 1)
    monkeypatch.setattr(packing, "RANKED", 10)
    docs = spark.createDataFrame([(1, "a " * 400)] * 30 + [(None, "b c")] * 50, "doc_id long, text string")
    rows = packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.length == 64).sum() > len(rows) / 2 and rows[rows.length == 64].sequence_id.is_unique
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 64
    assert rows.doc_id.isna().sum() == 50


def test_very_long_runs_are_encoded_like_short_ones():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference, encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.load_tokenizer(f"{folder}/byte_bpe_50k.tiktoken")
    for text in ("a" + " " * 1_200_000 + "b c", "\n \t" * 400_000, "a \x1c" + "\u3000 " * 600_000 + "\x1fb", "ab" * 600_000):
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(str(data_dir / "sf0.01" / f"{t}.parquet")) for t in ("documents", "labels"))
    scored = quality_model.fit_quality(docs, labels)(docs).join(labels, "doc_id").where(quality_model.held_out()).toPandas()
    assert ((scored.score >= quality_model.ACCEPTED) == (scored.quality == 1)).mean() > 0.93
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x " * 9000)], "doc_id long, text string")
    assert odd.count() == quality_model.fit_quality(docs, labels)(odd).where("score BETWEEN 0 AND 1").count()
    assert quality_model.fit_quality(docs, labels.limit(0))(odd).where("score = 0.5").count() == 3


def test_word_vectors_are_sums_over_all_documents(spark):
    """Against plain Python, with a word that no labelled document holds."""
    texts = ["good words, here", None, "", "Unseen good words unseen", "x"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    stems, styles = quality_model.index_vectors()
    buckets = quality_model.Buckets()
    want = np.zeros_like(stems)
    for text in texts:
        found = [buckets[w] for w in (text or "").split()]
        for i, (stem, _) in enumerate(found):
            for near, style in found[max(0, i - 2):i] + found[i + 1:i + 3]:
                want[stem] += stems[near] + 2 * styles[style]
    assert (quality_model.context_sums(docs, "text") == want).all() and want[buckets["unseen"][0]].any()
    assert not quality_model.context_sums(docs.limit(0), "text").any()


def test_languages_on_held_out_documents_and_switched_text(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    held_out = quality_model.held_out("doc_id", 3, 1)
    field = language_model.fit_languages(docs, ~held_out)
    found = language_model.identify_languages(docs.where(held_out), field).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !!",), ("½ 3² ①",)], "text string")
    assert {r.lang_pred for r in language_model.identify_languages(odd, field).collect()} == {"und"}
    english, french = (next(t for t, n in zip(found.text, found.lang, strict=True) if n == lang and len(t.split()) > 30) for lang in ("en", "fr"))
    words, _ = language_model.Labeller(field).word_probabilities([" ".join(english.split()[:30] + french.split()[:30])])[0]
    labels = [field.names[i] for i in words.argmax(1)]
    assert labels[:25].count("en") > 20 and labels[35:].count("fr") > 20
    assert language_model.fit_languages(docs.limit(0), F.lit(True)) is None


def small_field(size=3):
    """A field over one-letter words with made-up weights."""
    rng = np.random.default_rng(4)
    return language_model.LanguageField([*"abc"][:size], {}, rng.normal(0, 0.5, (language_model.HASHED, size)).astype("f4"), rng.normal(0, 1, (size, size)).astype("f4"))


def test_word_probabilities_equal_the_sum_over_all_paths(monkeypatch):
    """Also where a text is worked on in several chains."""
    field, words = small_field(), [*"pqrstuv"]
    evidence = field.evidence(words)
    want = np.zeros_like(evidence)
    for path in itertools.product(range(3), repeat=len(words)):
        weight = np.exp(sum(evidence[i, k] for i, k in enumerate(path)) + sum(field.moves[a, b] for a, b in itertools.pairwise(path)))
        want[range(len(words)), path] += weight
    want /= want.sum(1, keepdims=True)
    for chain in (64, 3, 2):
        monkeypatch.setattr(language_model, "CHAIN", chain)
        found = language_model.Labeller(field).word_probabilities(["p", " ".join(words), "", "q r"])
        assert np.allclose(found[1][0], want, atol=1e-4) and [len(f) for f, _ in found] == [1, 7, 0, 2]


def test_evidence_crosses_the_ends_of_chains():
    """Made-up texts in which a single chain holds the only words that tell the language."""
    field = small_field(2)
    field.weights[:], field.moves[:] = 0, np.log([[0.999, 0.001], [0.001, 0.999]])
    field.weights[language_model.features("one", {})[-1], 0] = field.weights[language_model.features("two", {})[-1], 1] = 5
    words = ["one"] * 60 + ["12"] * 3 + ["one"] + ["12"] * 100
    found = language_model.Labeller(field).word_probabilities([" ".join(words), " ".join(["12"] * 100 + ["two"])])
    assert found[0][0][64, 0] > 0.99 and found[1][0][60, 1] > 0.9


def test_learning_reads_whole_texts():
    text = " ".join(f"w{i}x" for i in range(1000))
    rows = pd.concat(language_model._fragments(iter([pd.DataFrame({"lang": ["en"], "_text": [text]})])))
    assert " ".join(w for words in rows.words for w in words) == text


def test_long_words_are_judged_by_all_their_letters():
    rng = random.Random(7)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(2, 9)))
    field = language_model.fit_field([(lang, [word(letters) for _ in range(12)]) for lang, letters in [("first", "abcdefgh"), ("second", "stuvwxyz")] * 300])
    mostly_second = "abcdefghabcdefgh" + "".join(word("stuvwxyz") for _ in range(100)) + "abc"
    assert language_model.Labeller(field).languages([mostly_second, "abcdefgh" * 50_000])[0][0] == "second"
    assert len(language_model.features("abcd", {})) == 5 + 5 + 4


def test_pipeline_returns_the_token_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "word " * 5000), (3, None)], "doc_id long, text string")
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3}
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
