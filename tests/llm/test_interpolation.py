"""Tests for the distributed n-gram language model against an in-memory reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from pitlake.llm import queries, statements
from pitlake.llm.interpolation import score_documents
from tests.archives import read_table
from tests.llm.corpora import generate_text, table, with_edge_case_rows
from tests.llm.plain import split_words
from tests.support import assert_rows, connect_duckdb, collect_tuples


def events(text, order):
    tokens = ["< >"] * (order - 1) + split_words(text, lower=True) + ["</ >"]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceModel:
    def __init__(self, texts, order):
        self.ngrams, self.contexts = Counter(), Counter()
        for ngram in (ngram for text in texts for ngram in events(text, order)):
            for start in range(order):
                self.ngrams[ngram[start:]] += 1
                self.contexts[ngram[start:-1]] += 1
        self.types = sum(len(ngram) == 1 for ngram in self.ngrams)

    def estimates(self, ngram, vocab_size):
        """Return the bucket of the longest observed context and the probability estimate for each n-gram order."""
        bucket, estimates = (0, 0), [1 / (vocab_size + 1)]
        for length in range(1, len(ngram) + 1):
            context_count = self.contexts[ngram[-length:-1]]
            bucket = (
                (length - 1, context_count.bit_length()) if context_count else bucket
            )
            estimates.append(self.ngrams[ngram[-length:]] / max(context_count, 1))
        return bucket, estimates


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    phrases = [generate_text(rng, rng.randint(1, 5)) for _ in range(300)]
    phrase_pool = [*phrases, *generate_text(rng, 300).split(), *["The THE"] * 300]
    texts = [
        " ".join([*rng.choices(phrase_pool, k=22), generate_text(rng, 3)])
        for _ in range(400)
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 20_000), (1, 1 << 22), (4, 1 << 22)]
)
def test_scores_match_interpolated_reference_model(spark, corpus, order, block_bytes):
    docs = with_edge_case_rows(random.Random(2), corpus)
    scores = score_documents(
        table(spark, docs), col("doc_id") % 5 != 0, order, block_bytes=block_bytes
    )
    model = ReferenceModel(
        [text for doc_id, text in docs if doc_id and doc_id % 5], order
    )
    total_tokens, expected = model.contexts[()], []
    for doc_id, text in docs:
        counts = [model.ngrams[ngram[-1:]] for ngram in events(text, order)]
        unigram_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (model.types + 1)))
            for count in counts
        )
        bucket_estimates = (
            model.estimates(ngram, model.types) for ngram in events(text, order)
        )
        score = sum(
            math.log10(scores.weights[bucket] @ estimates)
            for bucket, estimates in bucket_estimates
        )
        expected.append(
            (
                doc_id,
                bool(doc_id and doc_id % 5),
                len(counts),
                sum(map(bool, counts)),
                unigram_score,
                score,
                total_tokens,
            )
        )
    assert_rows(scores.rows.drop("perplexity"), expected)


def test_weights_maximize_held_out_likelihood_and_probabilities_sum_to_one(
    spark, corpus
):
    weights = score_documents(table(spark, corpus), lit(True), deleted_one_in=4).weights
    held_out_texts = {
        text for _, text in corpus if xxhash.xxh64_intdigest(text.encode(), 42) % 4 == 0
    }
    full_model, retained_model = (
        ReferenceModel([text for _, text in corpus if text not in excluded], 3)
        for excluded in ((), held_out_texts)
    )
    held_out_estimates = defaultdict(list)
    for ngram in (ngram for text in held_out_texts for ngram in events(text, 3)):
        bucket, estimates = retained_model.estimates(ngram, full_model.types)
        held_out_estimates[bucket].append(estimates)
    for bucket, estimates in held_out_estimates.items():
        estimates, em_weights = np.array(estimates), np.full(4, 0.25)
        for _ in range(500):
            em_weights = (
                em_weights * estimates / (estimates @ em_weights)[:, None]
            ).mean(axis=0)
        assert np.log(
            estimates @ em_weights / (estimates @ weights[bucket])
        ).sum() < 4 + 0.002 * len(estimates)
    vocabulary = [ngram for ngram in full_model.ngrams if len(ngram) == 1] + [
        ("unseen",)
    ]
    for context in (
        ("< >", "< >"),
        ("the", "the"),
        ("unseen", "the"),
        ("the", "unseen"),
    ):
        bucket_estimates = (
            full_model.estimates(context + word, full_model.types)
            for word in vocabulary
        )
        assert sum(
            weights[bucket] @ estimates for bucket, estimates in bucket_estimates
        ) == pytest.approx(1)


def test_handles_empty_training_set(spark):
    scored_df = score_documents(table(spark, [(1, "a b"), (2, None)]), lit(False)).rows
    assert_rows(
        scored_df,
        [(1, False, 3, 0, 0.0, 0.0, 0, 1.0), (2, False, 1, 0, 0.0, 0.0, 0, 1.0)],
    )
    assert score_documents(table(spark, []), lit(True)).rows.isEmpty()


def test_likelihood_query_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    scores = queries.document_likelihoods(spark, medium_dir).toArrow()
    training_ids = [
        row["doc_id"]
        for row in read_table(medium_dir, "documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 10
    ]
    connection = connect_duckdb(medium_dir).register(
        "training", pa.table({"doc_id": training_ids})
    )
    expected = pa.table(connection.sql(statements.UNIGRAM_SCORES))
    assert_rows(
        collect_tuples(scores.select(expected.column_names)), collect_tuples(expected)
    )
    held_out = [row for row in scores.to_pylist() if row["held_out"]]
    assert len(held_out) == len(scores) - len(training_ids) and not {
        row["doc_id"] for row in held_out
    } & set(training_ids)
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.9 * len(
        held_out
    )
