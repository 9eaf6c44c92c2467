"""Data skew tests: a duplicate group with a third of all rows must not overload one task or expand to all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from pitlake.llm import embeddings, simhash, substrings
from pitlake.llm.blocks import BlockedCorpus
from pitlake.session import changed_settings
from pitlake.sources.literal import literal_table
from pitlake.storage.scratch import materialize
from tests.llm.corpora import generate_text
from tests.support import assert_rows
from tests.test_plans import CLUSTER_LIKE_CONF, max_task_share


@pytest.fixture
def numbers(spark):
    """Yield IDs of which a third share one ``key``, with broadcast joins disabled and scans split across many tasks."""
    with changed_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.files.minPartitionNum": "12"}
    ):
        yield spark.range(30_000, numPartitions=12).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def test_exact_duplicates_are_grouped_without_task_skew(numbers):
    groups = simhash.simhash_groups(
        numbers.selectExpr("id AS doc_id", "md5(string(key)) AS text")
    )
    assert groups.filter("component_id = 0").count() == 10_000
    assert max_task_share(groups) < 0.1


def test_dense_fingerprint_cluster_yields_few_edges_without_task_skew(spark, numbers):
    cluster = [
        sum(1 << bit for bit in bits)
        for size in range(13)
        for bits in combinations(range(0, 60, 5), size)
    ]
    edges = simhash.find_hamming_edges(
        materialize(literal_table(spark, zip(cluster), "bits long"))
    )
    num_near_duplicate_pairs = len(cluster) * (12 + 66 + 220) // 2
    assert len(cluster) - 1 <= edges.count() < num_near_duplicate_pairs / 3
    assert max_task_share(edges) < 0.1


def test_repeated_passage_anchors_are_emitted_once_per_block(spark):
    passage = generate_text(random.Random(1), 70)
    docs = spark.range(5000, numPartitions=2).select(
        col("id").alias("doc_id"), lit(passage).alias("text")
    )
    blocks = BlockedCorpus.store(docs, "doc_id", "text", 1 << 19)
    search = substrings._PassageSearch(
        13, 7, substrings.difference_cover(7), blocks.buckets
    )
    anchor_counts_df = (
        blocks.map(search.send_anchors, substrings._KEYS_SCHEMA)
        .groupBy("block")
        .agg(F.sum(length("keys") / 4))
    )
    expected_count = sum(position % 7 in search.cover for position in range(70 - 6))
    assert_rows(
        anchor_counts_df.drop("block"), [(expected_count,)] * blocks.rows.count()
    )


def test_dense_vector_cluster_is_counted_without_materializing_all_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(64) + 0.05 * rng.standard_normal((2000, 64))
    rows = enumerate(np.vstack([cluster, rng.standard_normal((4000, 64))]).tolist())
    edge_counts = []
    original_component_roots = embeddings.component_roots
    monkeypatch.setattr(
        embeddings,
        "component_roots",
        lambda edges: edge_counts.append(edges.count())
        or original_component_roots(edges),
    )
    result_df = embeddings.find_embedding_duplicates(
        literal_table(spark, rows, "vec_id long, embedding array<float>")
    ).rows
    assert_rows(
        result_df.filter("n_links > 0").groupBy("n_links", "component_id").count(),
        [(1999, 0, 2000)],
    )
    assert edge_counts[0] < 5 * len(cluster)
