"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the columns of ``docs``, including extra ones.
Empty input produces empty output. This module is part of ``pitlake.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, when

from pitlake.llm import decontamination, pieces, secrets, simhash, toxicity
from pitlake.llm.queries import load_vocabulary, read_table
from pitlake.storage.scratch import LatestCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, as learned from ``labels``.

    Null text is treated as empty, a null language uses the default threshold, and duplicates are scored independently.
    """
    return (
        toxicity.classify_toxicity(docs, read_table(spark, sf_dir, "labels"))
        .filter("NOT rejected")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the smallest id per connected cluster.

    Null and blank texts form one cluster, null ids sort last, and exact duplicates are reduced to one row.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a ``benchmark`` item. Null and empty texts are kept, and duplicates get the same result."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in ``text`` and recompute ``n_chars`` for the modified rows.

    No rows are dropped. Rows with no secrets or with null text are unchanged.
    """
    masked = secrets.masked_text(
        secrets.train_randomness_model(secrets.bootstrap_samples(docs))
    )
    n_chars = when(masked != col("text"), length(masked)).otherwise(col("n_chars"))
    return docs.withColumns({"text": masked, "n_chars": n_chars})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the original text).

    No rows are dropped, and null text is encoded as empty. Existing columns with these names are overwritten, and
    any ``decoded`` column is dropped.
    """
    encoded = pieces.encode_and_decode(docs, load_vocabulary())
    metrics = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": expr("decoded = coalesce(text, '')"),
    }
    return encoded.withColumns(metrics).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is checkpointed to the shared scratch directory and released once the next is written.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = LatestCheckpoint()
    for _, stage in upstream_stages:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
