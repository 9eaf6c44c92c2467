"""Tests for the language, toxicity and URL classifiers, evaluated by accuracy on held-out rows."""

from __future__ import annotations

import math
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from pitlake.llm import (
    boosting,
    language,
    queries,
    statements,
    toxicity,
    training,
    urls,
)
from tests.archives import read_table
from tests.conftest import sample_dir
from tests.llm.corpora import SYLLABLES, make_edge_case_texts, generate_text, table
from tests.support import assert_matches_sql, assert_rows, final_plan, collect_tuples

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
# Made-up placeholder words used instead of real insults.
INSULTS = {
    "en": ["grunk", "blorp", "snarf"],
    "de": ["knorz", "quaddel"],
    "ru": ["хрюмз", "бзык"],
}


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


def test_bounded_sample_respects_limit_regardless_of_partitioning(spark):
    samples = []
    for num_partitions in (1, 7):
        df = spark.range(5000, numPartitions=num_partitions).selectExpr(
            "if(id % 3 = 0, -1, id) AS key"
        )
        samples.append(
            sorted(collect_tuples(df.where(training.bounded_sample(df, "key", 100))))
        )
        assert df.where(training.bounded_sample(df, "key", 5000)).count() == 5000
    assert samples[0] == samples[1] and 90 <= len(samples[0]) <= 100


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), k=7000)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 30), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (None, text, lang)
        for text in make_edge_case_texts(rng)
        for lang in ("en", None)
    ] + [rows[0]] * 3000
    return language.train_language_model(
        table(spark, [*rows, (1, "ξένη γλώσσα", "el")], DOCS), max_training_rows=6000
    )


def test_language_model_is_accurate_and_calibrated_on_unseen_texts(
    spark, language_model
):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(1, 6), lang := rng.choice(list(SYLLABLES))),
            lang,
        )
        for doc_id in range(900)
    ]
    predictions_df = language.identify_languages(
        table(spark, rows, DOCS), language_model
    )
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.98 and abs(confidence - accuracy) < 0.02
    assert (
        language_model.languages == ("de", "el", "en", "ru")
        and language_model.temperature != 1
    )


def test_language_identification_handles_edge_case_texts(spark, language_model):
    rng = random.Random(3)
    mostly_russian = (
        f"{generate_text(rng, 3, 'de')} {generate_text(rng, 150_000, 'ru')}"
    )
    lang_by_text = {
        None: "und",
        "": "und",
        "12 + 3 😀": "und",
        mostly_russian: "ru",
        "Schüpfung": "de",
    }
    predictions_df = language.identify_languages(
        table(spark, [(None, text) for text in lang_by_text] * 2), language_model
    )
    assert_rows(
        predictions_df.selectExpr("lang_pred", "score = 0"),
        [(lang, lang == "und") for lang in lang_by_text.values()] * 2,
    )
    assert language.identify_languages(table(spark, []), language_model).isEmpty()


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(["abab", "", "Ж", generate_text(random.Random(4), 50)])
    expected = language._count_ngrams(texts)
    assert sorted(expected[2][expected[0] == 0]) == [1] * 7 + [2] * 4
    for chunk_size in (1, 2, 7):
        monkeypatch.setattr(language, "_STRIPE_CHARACTERS", chunk_size)
        assert all(map(np.array_equal, expected, language._count_ngrams(texts)))


def test_l1_regularization_makes_weights_sparse(spark):
    rng = random.Random(5)
    docs = table(
        spark,
        [
            (doc_id, generate_text(rng, 20, lang), lang)
            for doc_id in range(100)
            for lang in ("en", "de")
        ],
        DOCS,
    )
    dense_model, sparse_model = (
        language.train_language_model(docs, ftrl=language.FtrlParams(l1=l1))
        for l1 in (0.0, 0.5)
    )
    assert 0 < len(sparse_model.active) < len(dense_model.active) / 2


def test_language_is_undetermined_without_labelled_texts(spark):
    model = language.train_language_model(
        table(spark, [(1, "word", None), (2, "12", "en")], DOCS)
    )
    predictions_df = language.identify_languages(table(spark, [(1, "word")]), model)
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_language_query_is_accurate_on_held_out_fold(spark, medium_dir):
    langs = {row["doc_id"]: row["lang"] for row in read_table(medium_dir, "documents")}
    actual = collect_tuples(queries.document_languages(spark, medium_dir))
    assert_rows(
        [row[:2] for row in actual], [(doc_id, is_held_out(doc_id)) for doc_id in langs]
    )
    assert (
        np.mean(
            [
                predicted == langs[doc_id]
                for doc_id, held_out, predicted, _ in actual
                if held_out
            ]
        )
        > 0.98
    )


def test_detects_insults_at_any_position_in_unlabelled_texts(spark):
    rng = random.Random(6)
    rows, ground_truth = [], {}
    for doc_id in range(7000):
        lang, ground_truth[doc_id] = rng.choice(list(INSULTS)), rng.random() < 0.15
        words = generate_text(rng, rng.randint(5, 80), lang).split()
        words[rng.randrange(len(words))] += (
            f" {rng.choice(INSULTS[lang]).title()}!" * ground_truth[doc_id]
        )
        rows.append((doc_id, " ".join(words), lang))
    edge_cases = [(-1, text, None) for text in make_edge_case_texts(rng)[:8]]
    edge_cases += [(None, "grunk", "xx"), (-2, "ha " * 300_000 + "blorp", "en")]
    labels = [(doc_id, int(ground_truth[doc_id])) for doc_id in range(6000)] + [
        (None, 1),
        (6001, None),
        (99_999, 1),
    ]
    labels = table(spark, labels + labels[:5], "doc_id long, label int").withColumn(
        "toxic", col("label")
    )
    predictions_df = toxicity.classify_toxicity(
        table(spark, rows + edge_cases + edge_cases, DOCS), labels
    )
    actual = collect_tuples(
        predictions_df.select(
            "row.doc_id", "row.score", col("score").alias("own"), "rejected"
        )
    )
    assert len(actual) == len(rows) + 2 * len(edge_cases)
    assert all(extra == "extra" and 0 <= score <= 1 for _, extra, score, _ in actual)
    assert (
        np.mean(
            [
                rejected == ground_truth[doc_id]
                for doc_id, *_, rejected in actual
                if (doc_id or 0) >= 6000
            ]
        )
        > 0.99
    )
    assert {(row[0], row[-1]) for row in actual if row[0] not in ground_truth} == {
        (-1, False),
        (-2, True),
        (None, True),
    }


def test_wide_convolution_filters_learn_word_order(spark):
    rng = random.Random(7)

    def make_example(toxic):
        return (
            f"{generate_text(rng, rng.randint(1, 4))} {'go away' if toxic else 'away go'} {generate_text(rng, 2)}",
            toxic,
        )

    train_examples, test_examples = (
        [make_example(i % 2) for i in range(count)] for count in (3000, 200)
    )
    model = toxicity.train_classifier(
        table(spark, train_examples, "text string, label int"), label="label"
    )
    scored_df = table(spark, test_examples, "text string, label int").select(
        "label", model.score()
    )
    assert (
        np.mean([(score > 0.5) == label for label, score in collect_tuples(scored_df)])
        > 0.95
    )


def test_training_drops_exact_duplicates_but_keeps_texts_sharing_a_passage(
    spark, monkeypatch
):
    rng = random.Random(8)
    passage = generate_text(rng, 20)
    examples = [(f"{generate_text(rng, 30)} {passage}", i % 2) for i in range(200)]
    examples.append((examples[0][0], 1))
    training_labels = []

    def spy_train_in_shards(df, *args):
        training_labels.extend(toxic for (toxic,) in collect_tuples(df.select("toxic")))
        return training.train_in_shards(df, *args)

    monkeypatch.setattr(toxicity, "train_in_shards", spy_train_in_shards)
    toxicity.train_classifier(
        table(spark, examples + examples[:50], "text string, label int"),
        label="label",
        epochs=1,
    )
    assert (len(training_labels), sum(training_labels)) == (201, 101)


def test_learns_rare_insult_in_large_vocabulary(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(135_000)]
    examples = []
    for _ in range(9):
        rng.shuffle(words)
        examples += [
            (" ".join(words[start : start + 3000]), 0)
            for start in range(0, len(words), 3000)
        ]
    insult = INSULTS["en"][0]
    examples += [(f"{words[i]} {insult}", 1) for i in range(8)]
    model = toxicity.train_classifier(
        table(spark, examples, "text string, label int"), label="label"
    )
    scores = dict(
        collect_tuples(
            table(spark, [(0, "w1 w2"), (1, f"w1 {insult} w2")]).select(
                "doc_id", model.score()
            )
        )
    )
    assert scores[0] < toxicity.DEFAULT_THRESHOLD < scores[1]


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    score_specs = {
        "high": (0.605, 0.9, 20),
        "low": (0.01, 0.125, 20),
        "easy": (0.0, 1.0, 20),
        "rare": (0.6, 0.9, 3),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, (*scores, n) in score_specs.items()
        for toxic in (False, True) * n
    ]
    thresholds = toxicity.calibrate_thresholds(
        spark.createDataFrame(rows, "lang string, score double, toxic boolean")
    )
    assert_rows(thresholds, [("high", 0.61), ("low", 0.12), ("easy", 0.3)])


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_rejects_no_rows_without_toxic_examples(spark, labels):
    labels = spark.createDataFrame(labels, LABELS)
    predictions_df = toxicity.classify_toxicity(
        table(spark, [(1, "a b", "en"), (2, None, None)], DOCS), labels
    )
    assert_rows(predictions_df.select("threshold", "rejected"), [(0.3, False)] * 2)
    assert toxicity.classify_toxicity(table(spark, [], DOCS), labels).isEmpty()


def test_toxicity_query_is_accurate_on_held_out_fold(spark):
    data_dir = sample_dir("sf0.1")
    rows_by_id = {
        row["doc_id"]: row
        for row in queries.toxicity_scores(spark, data_dir).toArrow().to_pylist()
    }
    assert len(rows_by_id) == len(read_table(data_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            row["score"] >= 0.3,
        )
    held_out = [
        row for row in read_table(data_dir, "labels") if is_held_out(row["doc_id"])
    ]
    predictions = [
        (row["toxic"], rows_by_id[row["doc_id"]]["predicted"]) for row in held_out
    ]
    positive_rates = [
        np.mean([predicted for toxic, predicted in predictions if toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_boosted_trees_learn_feature_interaction(spark):
    df = spark.range(4000).selectExpr(
        "id % 10 AS a", "id DIV 10 % 10 AS b", "hash(id) AS noise", "id"
    )
    df = df.withColumn("yes", expr("a > 6 AND b < 3 OR a = 0"))
    model = boosting.train_forest(
        df.where("id < 3000"),
        ["noise", "a", "b"],
        "yes",
        boosting.BoostingParams(trees=5),
    )
    assert (
        df.where("id >= 3000")
        .where((model.probability() > 0.5) != col("yes"))
        .isEmpty()
    )


def test_url_classifier_applies_rules_then_falls_back_to_model(spark):
    rng = random.Random(8)

    def make_url(is_spam):
        noise = "".join(
            rng.choices(
                string.ascii_lowercase + string.digits * 2, k=rng.randint(8, 20)
            )
        )
        return (
            f"http://{noise}.net/{noise}?a=1&b={noise}"
            if is_spam
            else f"https://{generate_text(rng, 1)}.net/{generate_text(rng, 1)}"
        )

    examples = [(make_url(is_spam), is_spam) for is_spam in (True, False) * 400] + [
        (None, True),
        ("http://a.net/", None),
    ]
    model = urls.train_url_model(
        table(spark, examples, "url string, blocked boolean"),
        500,
        boosting.BoostingParams(trees=5),
    )
    cases = {
        "HTTP://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "a://com/de/://x.org/": ("com", "/de/://x.org/", "com/de/", "block"),
        f"{make_url(True).replace('.net/', '.com/fr/')}": (
            None,
            None,
            "com/fr/",
            "allow",
        ),
        "http://É.org?q=/": ("É.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        f"://{'x' * 200_000}#/": ("x" * 200_000, "", None, None),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, None)),
        **{
            make_url(is_spam): (None, None, None, "block" if is_spam else "allow")
            for is_spam in (True, False) * 50
        },
    }
    predictions_df = urls.classify_urls(
        table(spark, [(url,) for url in cases] * 2, "url string"),
        queries.URL_RULES,
        model,
    )
    actual = collect_tuples(
        predictions_df.select("url", "host", "path", "rule", "verdict", "score")
    )
    assert len(actual) == 2 * len(cases)
    for url, *fields, extra in actual:
        assert (
            extra == "extra"
            and fields[2] == cases[url][2]
            and fields[3] in ("allow", "block")
        )
        assert all(
            expected in (None, value) for value, expected in zip(fields, cases[url])
        )


def test_url_lexical_features_and_defaults_with_empty_training_set(spark):
    model = urls.train_url_model(table(spark, [], "url string, blocked boolean"))
    url = "a://b-1.cc/d/22?x=1&y#&"
    pages = table(spark, [(url,)], "url string")
    entropy = -sum(math.log2(url.count(char) / len(url)) for char in url) / len(url)
    features = urls._with_features(
        urls._parse_urls(pages, "url"), model.suffixes
    ).select(*urls.FEATURES)
    assert_rows(features, [(23, 6, 1, 1, 1 / 6, 2, 4 / 23, 2, entropy, 0, 0.5)])
    assert_rows(
        urls.classify_urls(pages, [], model).select("verdict", "block_score"),
        [("allow", 0.5)],
    )
    assert urls.classify_urls(
        table(spark, [], "url string"), queries.URL_RULES, model
    ).isEmpty()


def test_url_query_matches_sql_and_uses_only_native_operators(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir)
    assert_matches_sql(
        verdicts.select("page_id", "host", "path", "rule"),
        statements.URL_RULE_MATCHES,
        medium_dir,
    )
    rule_verdicts = {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert set(collect_tuples(verdicts.select("rule", "verdict"))) <= rule_verdicts | {
        (None, "allow"),
        (None, "block"),
    }
    prediction_counts = dict(
        collect_tuples(verdicts.where("rule IS NULL").groupBy("verdict").count())
    )
    assert 0 < prediction_counts["block"] < prediction_counts["allow"] / 4
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian", final_plan(verdicts))
