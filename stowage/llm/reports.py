"""The corpus operators applied to a folder of tables.

Each function takes ``(SparkSession, folder)``, reads ``<table>.parquet`` below the
folder in full and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import (
    exact_dedup,
    importance,
    jaccard_join,
    license_scan,
    minhash_dedup,
    packing,
    pu_learning,
    quality_rules,
    secret_scan,
    sentencepiece_bpe,
    url_filters,
    whitening,
)
from stowage.llm.url_filters import UrlRule

URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]

BASE_SECRETS = ("assign", "access", "hex")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays, and how many copies there are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return exact_dedup.find_exact_copies(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the counts of its whole text and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_rules.apply_rules(docs).select(
        "doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "broken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, whether listed rules or its host's reputation let its url pass."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    outcomes = pages.select(url_filters.url_host(F.col("url")).alias("host"), url_filters.junk_page(F.col("html")).alias("bad"))
    reputations = url_filters.host_reputations(outcomes)
    return url_filters.filter_urls(pages.select("page_id", "url"), reputations, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the number and digest of its SentencePiece ids, and the digest of the text they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = sentencepiece_bpe.decode_ids(sentencepiece_bpe.encode_texts(docs, model), model)
    return decoded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with its place in a sequence of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the licences that its text states."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return license_scan.find_licenses(docs).select("doc_id", "licenses", "known_sentences")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def _label_scores(spark: SparkSession, folder: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Scores of all documents by a model that has seen neither labels nor texts of the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = _fold(F.col("doc_id"), folds) != held_out
    model = pu_learning.learn(docs.where(seen).select(F.col("doc_id").alias("id"), "text"),
                              labels.where(seen).select(F.col("doc_id").alias("id"), F.col(label).alias("label")))
    return pu_learning.score_texts(docs, model).select(
        F.col("id").alias("doc_id"), F.coalesce(_fold(F.col("id"), folds) == held_out, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how likely it is of good quality; a third of the labels is held out for tests."""
    return _label_scores(spark, folder, "quality", 3, 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how likely it is toxic; a fifth of the labels is held out for tests."""
    return _label_scores(spark, folder, "toxic", 5, 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the smallest id among documents that chains of similar texts reach."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return jaccard_join.similar_texts(docs).withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the secrets in its text: counts, and their kinds and places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = secret_scan.find_secrets(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in BASE_SECRETS],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every usable vector, its whitened place along each of up to eight leading components.

    ``deviation`` is null where the exact sum doesn't fit 64 bits; ``whitening.whiten`` has it in full.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return (whitening.whiten(vectors)
            .select("*", F.posexplode("whitened").alias("at", "place"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
                    F.col("place").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the smallest id among documents that chains of near duplicates reach, and whether it is that one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return minhash_dedup.near_duplicates(docs).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much it resembles the benchmark's texts, and its rank if it is drawn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.resample(docs, target).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
