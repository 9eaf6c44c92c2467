"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, sha2

from pitlake.llm import (
    decontamination,
    embeddings,
    interpolation,
    language,
    pieces,
    simhash,
    substrings,
    toxicity,
    urls,
)
from pitlake.storage.files import escape_glob

TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def load_vocabulary(tokenizer_dir: str | None = None) -> pieces.Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return pieces.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum item overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "coalesce(array_max(leaks.overlap), 0) AS overlap",
        "array_contains(leaks.has_answer, true) AS has_answer",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine similarity threshold of 0.9, its component and whether it is retained."""
    return embeddings.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    ).rows


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rule, falling back to a tree model trained on weak labels from rules and spam words."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.train_url_model(urls.generate_weak_labels(pages, URL_RULES))
    return urls.classify_urls(pages, URL_RULES, model).drop("url")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model, holding out one of ten folds from training."""
    scored = interpolation.score_documents(
        read_table(spark, data_dir, "documents"), training=~in_fold(10, 0)
    ).rows
    return scored.selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = pieces.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default (0.3) and per-language thresholds.

    Held-out labels are excluded from training.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(4, 2))
    scored = toxicity.classify_toxicity(docs, labels).withColumn(
        "doc_id", col("row.doc_id")
    )
    predicted = (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )
