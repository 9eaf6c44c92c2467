"""Tests that injected secrets and benchmark items are detected and clean texts are left unchanged."""

from __future__ import annotations

import asyncio
import builtins
import os
import random
import string
import unittest
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.llm import decontamination, latent, queries
from pitlake.llm.text import Words
from tests.archives import read_table
from tests.llm import plain
from tests.llm.corpora import generate_text, table, with_edge_case_rows
from tests.support import assert_rows, final_plan, collect_tuples

ITEM_SCHEMA = "item_id long, text string"
# Every credential in this file is made up for the tests.
HEX = "0123456789abcdef" * 2
PATTERN_CASES = [
    f'é😀 token = "{HEX}" and PassWd\':  abc.def=gh, secret=short api_key:apikey=12345678',
    f"{HEX[1:]} {HEX}0X{HEX} AKIA{'B' * 11} xAKIAAKIA{'7' * 8}a APIKEY=AKIA{'C' * 12}",
    "token=secret =abcdefghij toKen=abcdefghij ſecret=abcdefghij password\t=abcdefghij",
]


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, rng.randint(5, 400), rng.choice(["en", "de"])))
        for doc_id in range(300)
    ]


def collect_secret_spans(df):
    return [
        (text, [tuple(span.values()) for span in spans])
        for text, spans in collect_tuples(df.select("text", "secrets"))
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, words):
    position_masks = defaultdict(int)
    for position, word in enumerate(item):
        position_masks[word] |= 1 << position
    assert decontamination.common_subsequence_length(
        position_masks, len(item), words
    ) == plain.lcs_length(item, words)


def test_randomized_svd_captures_nearly_as_much_energy_as_exact_svd(spark, clean):
    texts = [text for _, text in clean[:40]]
    docs = table(spark, list(enumerate(texts))).select("text")
    words = Words.normalised(pa.array(texts))
    passages = latent.Passages.cut(words, words.hashes())
    frequencies = latent.count_passage_frequencies(docs)
    space = latent.fit_latent_space(
        docs, latent.compute_idf(frequencies), rank=40, power_iterations=3
    )
    terms, term_indices = np.unique(passages.terms, return_inverse=True)
    matrix = np.zeros((len(passages.terms), len(terms)))
    np.add.at(
        matrix,
        (np.arange(len(matrix))[:, None], term_indices),
        passages.tf_idf(space.idf),
    )
    assert frequencies[-1] == len(matrix) and frequencies[
        :-1
    ].sum() == np.count_nonzero(matrix)
    assert np.allclose(space.basis.T @ space.basis, np.eye(40), atol=1e-4)
    assert (space.project(passages) ** 2).sum() >= 0.9 * (
        np.linalg.svd(matrix, compute_uv=False)[:40] ** 2
    ).sum()


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 30_000])
def test_detects_verbatim_and_paraphrased_items_at_any_position(
    spark, clean, index_bytes
):
    rng = random.Random(4)
    items = [generate_text(rng, rng.choice([8, 14, 30, 60, 150])) for _ in range(240)]

    def paraphrase(item):
        words = item.split()
        for position in rng.sample(range(len(words)), len(words) // 5):
            words[position] = generate_text(rng, rng.randint(0, 2))
        return " ".join(words)

    transforms = (str, lambda item: item.upper().replace(" ", "!, “"), paraphrase)
    contaminated_rows = [
        (
            1000 + item_id,
            f"{generate_text(rng, rng.randint(0, 90))} {transforms[item_id % 3](item)} {generate_text(rng, rng.randint(0, 40))}",
        )
        for item_id, item in enumerate(items)
    ]
    rows = [
        *with_edge_case_rows(rng, clean),
        *contaminated_rows,
        (2000, f"{items[1]} {generate_text(rng, 100_000)} {items[0]}"),
    ]
    benchmark = table(
        spark,
        [*enumerate(items), (0, items[0]), (900, None), (901, ""), (902, "?!")],
        ITEM_SCHEMA,
    )
    leaks_df = decontamination.find_leaks(
        table(spark, rows), benchmark, index_bytes=index_bytes
    )
    actual = collect_tuples(leaks_df.select("doc_id", "leaks.item_id"))
    flagged = {doc_id: item_ids for doc_id, item_ids in actual if item_ids}
    assert len(actual) == len(rows) and flagged.pop(2000) == [0, 1]
    assert all(item_ids == [doc_id - 1000] for doc_id, item_ids in flagged.items())
    false_negatives = [
        doc_id - 1000 for doc_id, _ in contaminated_rows if doc_id not in flagged
    ]
    assert (
        all(item_id % 3 == 2 for item_id in false_negatives)
        and len(false_negatives) <= 0.05 * len(items) / 3
    )


def test_low_overlap_paraphrase_is_flagged_only_when_answer_is_present(spark, clean):
    rng = random.Random(5)
    question = [f"q{i}" for i in range(20)]
    answer = "forty two apples"
    paraphrase = " ".join(
        word if position % 5 < 3 else generate_text(rng, 1)
        for position, word in enumerate(question)
    )
    rows = [
        (-1, f"{paraphrase}? Forty-two apples."),
        (-2, f"{paraphrase}? Who knows."),
        (-3, answer),
        (-4, " ".join(question)),
    ]
    benchmark = table(
        spark,
        [(None, " ".join(question), answer), (8, generate_text(rng, 20), None)],
        f"{ITEM_SCHEMA}, answer string",
    )
    leaks_df = decontamination.find_leaks(
        table(spark, rows + clean), benchmark, answer="answer"
    )
    assert_rows(
        leaks_df.selectExpr("doc_id", "inline(leaks)"),
        [(-1, None, 0.6, True), (-4, None, 1.0, False)],
    )


def test_flags_excerpt_of_long_item_but_not_short_phrase(spark, clean):
    rng = random.Random(6)
    item = generate_text(rng, 200).split()
    rows = [
        (-size, f"{generate_text(rng, 37, 'de')} {' '.join(item[90 : 90 + size])} Ende")
        for size in (12, 24)
    ]
    leaks_df = decontamination.find_leaks(
        table(spark, rows + clean), table(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    )
    assert_rows(leaks_df.selectExpr("doc_id", "inline(leaks)"), [(-24, 7, 0.12, False)])


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 70_000])
def test_short_excerpt_detection_matches_brute_force_at_all_offsets(spark, index_bytes):
    rng = random.Random(7)
    items = [generate_text(rng, 70).split() for _ in range(300)]
    items += [items[0][:40] + items[1][:40], ["ha"] * 40]
    texts = [
        ["ha"] * 13,
        items[2][:7],
        items[2][7:14],
        items[3][-13:],
        items[0][:13] + items[4][-13:],
    ]
    for i, (size, start, doc_offset) in enumerate(
        product(range(12, 19), range(53), range(16))
    ):
        excerpt = items[i % 300][start : start + size]
        texts.append(
            [
                *generate_text(rng, 16 + doc_offset, "de").split(),
                *excerpt,
                *generate_text(rng, 32, "de").split(),
            ]
        )

    def extract_ngrams(words):
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    item_ids_by_ngram = defaultdict(list)
    for item_id, words in enumerate(items):
        for ngram in extract_ngrams(words):
            item_ids_by_ngram[ngram].append(item_id)
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for ngram in extract_ngrams(words)
        for item_id in item_ids_by_ngram[ngram]
    }
    docs = table(spark, list(enumerate(map(" ".join, texts))))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    leaks_df = decontamination.find_leaks(docs, benchmark, index_bytes=index_bytes)
    actual = collect_tuples(leaks_df.selectExpr("doc_id", "explode(leaks.item_id)"))
    assert len(actual) == len(expected) > 5000 and set(actual) == expected


def test_truncated_latent_space_recalls_paraphrases_above_exact_cosine_threshold(spark):
    rng = random.Random(8)
    items = [generate_text(rng, 20).split() for _ in range(400)]
    texts = []
    for words in items * 3:
        paraphrase = [
            word if position % 5 < 2 or position >= 15 else generate_text(rng, 2, "de")
            for position, word in enumerate(words)
        ]
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randint(16, 32), "de"),
                    *paraphrase,
                    generate_text(rng, 20, "de"),
                ]
            )
        )
    docs = table(spark, list(enumerate(texts)))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    actual = collect_tuples(
        decontamination.find_leaks(docs, benchmark).selectExpr(
            "doc_id", "explode(leaks.item_id)"
        )
    )

    idf = latent.compute_idf(latent.count_passage_frequencies(docs.select("text")))

    def compute_max_cosine(text, item):
        words = Words.normalised(pa.array([text, " ".join(item)]))
        passages = latent.Passages.cut(words, words.hashes())
        weights = passages.tf_idf(idf)
        term_matches = passages.terms[:-1, :, None] == passages.terms[-1]
        return (weights[:-1] * (term_matches @ weights[-1])).sum(axis=1).max()

    threshold = decontamination.MatchCriteria().min_cosine * np.sqrt(
        20 / latent.PASSAGE_WORDS
    )
    expected = {
        (doc_id, doc_id % 400)
        for doc_id, pair in enumerate(zip(texts, items * 3))
        if compute_max_cosine(*pair) >= threshold
    }
    assert len(expected & set(actual)) == len(expected) > 500


@pytest.mark.parametrize(
    "items", [[], [(1, None), (2, "...")], [(1, "never in any of these texts")]]
)
def test_drops_no_rows_without_contamination(spark, clean, items):
    docs = table(spark, [*clean[:20], (None, None), (None, None)])
    benchmark = table(spark, items, ITEM_SCHEMA)
    assert_rows(decontamination.drop_contaminated(docs, benchmark), docs)
    assert decontamination.drop_contaminated(table(spark, []), benchmark).isEmpty()


def test_leak_query_matches_substring_search_without_shuffle(spark, medium_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_table(medium_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table(medium_dir, "documents")
    }
    item_ids_by_doc = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in texts.items()
    }
    leaks_df = queries.benchmark_leaks(spark, medium_dir)
    assert any(item_ids_by_doc.values())
    expected = [
        (doc_id, bool(item_ids), item_ids)
        for doc_id, item_ids in item_ids_by_doc.items()
    ]
    assert_rows(leaks_df.select("doc_id", "contaminated", "item_ids"), expected)
    plan = final_plan(leaks_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
