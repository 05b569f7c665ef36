"""Corpus jobs: each takes the session and the folder of tables and covers a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.llm import chat, collocations, embedding_dedup, language_model, line_dedup, manifest, mixing, packing, personal_data, quality_model, quality_rules, simhash, warc
from moodring.llm.storage import read_corpus, stored

TOKENIZER = "byte_bpe_50k.tiktoken"


def tokenizer_path() -> str:
    """The rank file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return embedding_dedup.near_duplicate_vectors(read_corpus(spark, root, "embeddings"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out fold."""
    docs = read_corpus(spark, root, "documents")
    score = quality_model.fit_quality(docs, read_corpus(spark, root, "labels"))
    return score(docs.select("doc_id", "text")).select(
        "doc_id", quality_model.held_out().alias("held_out"), "score", (F.col("score") >= quality_model.ACCEPTED).cast("int").alias("predicted"))


def text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_corpus(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_corpus(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in sequences of at most 2048 tokens."""
    return packing.pack(read_corpus(spark, root, "documents"), tokenizer_path())


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number of exact matches of each kind, and where personal data stands in each document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    number = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.spans_text("exact"), 256).alias("base_sha256"), personal_data.spans_text("spans").alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and report what the archives hold."""
    return warc.page_records(warc.read_archives(warc.write_archives(read_corpus(spark, root, "pages"))))


def chat_turn_digests(conversations: DataFrame) -> DataFrame:
    """Rebuild conversations from their streamed log, render them for training and report what the rendered text holds."""
    return chat.chat_digests(stored(chat.format_chats(chat.streamed_events(conversations)), "chats"))


def rule_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules for every document."""
    ledger = quality_rules.rule_ledger(read_corpus(spark, root, "documents").select("doc_id", "text"))
    base = quality_rules.passes("v1")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~base).alias("base_failed"), (base & quality_rules.passes("v2")).alias("kept"), "failures")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold."""
    docs = read_corpus(spark, root, "documents")
    held_out = quality_model.held_out("doc_id", 3, 1)
    field = language_model.fit_languages(docs, ~held_out)
    return language_model.identify_languages(docs.select("doc_id", "text"), field).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def manifest_proofs(documents: DataFrame) -> DataFrame:
    """Digests and proof of every document in a Merkle manifest, checked against the ``received`` texts."""
    found = manifest.audit(documents, "received")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words keep closest together."""
    return collocations.collocations(read_corpus(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that many others hold: numbers of lines and a digest of what is left."""
    kept = line_dedup.drop_repeated_lines(read_corpus(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
