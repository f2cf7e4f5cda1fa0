"""Queries that apply the corpus operators to the whole ``documents`` table of a data folder.

Each takes the session and the folder.  Tokenizer files come from the folder in
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.discriminant_quality import describe_documents, learn_quality, score_quality
from quadro.llm.fertility_rules import judge_documents
from quadro.llm.histogram_shards import shard_documents
from quadro.llm.length_packing import pack_documents
from quadro.llm.maxent_model import score_documents, train_model
from quadro.llm.rank_language import identify_languages, learn_profiles
from quadro.llm.ranked_search import rank_documents
from quadro.llm.secret_scan import KINDS, find_secrets
from quadro.llm.sentence_pieces import encode_documents
from quadro.llm.shingle_join import near_duplicate_classes
from quadro.llm.tables import fold_of
from quadro.llm.web_archives import page_number, read_archives, write_archives
from quadro.llm.weighted_fingerprints import fingerprint_edits
from quadro.session import new_run_dir


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to, to compare encodings of a corpus."""
    encoded = encode_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints react to an edit of a quarter of each document, and to a different document."""
    return fingerprint_edits(documents(spark, folder))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with each document's place in its shard."""
    placed = shard_documents(documents(spark, folder), 16)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return placed.select("doc_id", "size", crc, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training windows of up to 4096 tokens that hold every token of the corpus once."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys or random-looking strings."""
    found = find_secrets(documents(spark, folder))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *map(number_of, KINDS[:3]), F.sha2(listed(fixed), 256).alias("base_sha256"), listed("spans").alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model learned from six sevenths of them, and under word counts alone."""
    docs = documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), 7) == 2
    model = train_model(docs.where(~held_out))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from profiles learned on three quarters of the labelled ones."""
    docs = documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labelled ones."""
    described = describe_documents(documents(spark, folder))
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = learn_quality(described.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(described, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the word, line and tokeniser-fertility rules, with the counts behind each verdict."""
    judged = judge_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "chars_per_token", "byte_share", "token_entropy")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives hold of each page, once all pages are written to them: its payload, or a reference to an equal one."""
    path = new_run_dir(spark, "web-archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = read_archives(spark, path, payloads=False)
    return records.select(page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_number("refers_to").alias("refers_to"), "problem")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents closest to each benchmark item by their words, to find training texts that give its answers away."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
