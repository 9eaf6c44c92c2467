"""Corpus filters must not materialize or shuffle the text column, and must give the same results at any input size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import expr

from pitlake.llm import decontamination, simhash, toxicity
from pitlake.session import changed_settings
from pitlake.sources.literal import literal_table
from pitlake.storage import scratch
from tests.llm.corpora import generate_text
from tests.support import assert_rows, final_plan, collect_tuples
from tests.test_plans import count_shuffles_above

TEXT_SCAN_PATTERN = r"FileScan parquet \[[^]]*\btext#"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_corpus(spark, rows):
    """Materialize (doc_id, text) rows with a language column and an extra column whose name needs quoting."""
    docs = literal_table(spark, rows, "doc_id long, text string")
    return scratch.materialize(
        docs.selectExpr("*", "'en' AS lang", "'extra' AS `a.``b`")
    )


@pytest.fixture
def stored_texts(monkeypatch):
    """Record the schema of each materialized DataFrame with a text column. The first entry is the test corpus."""
    schemas = []
    original_write = scratch._write_and_scan

    def spy_write(df, *args):
        if "text:string" in df.schema.simpleString():
            schemas.append(df.schema)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write_and_scan", spy_write)
    return schemas


def test_drops_near_duplicates_without_shuffling_text(spark, stored_texts):
    rng = random.Random(1)
    texts = [generate_text(rng, 30) for _ in range(40)]
    deduped_df = simhash.drop_near_duplicates(
        make_corpus(spark, enumerate(texts + texts[:10] * 3))
    )
    assert_rows(deduped_df, [(*row, "en", "extra") for row in enumerate(texts)])
    assert (
        count_shuffles_above(final_plan(deduped_df), TEXT_SCAN_PATTERN) == [0]
        and len(stored_texts) == 1
    )


def test_drops_near_and_exact_duplicates_with_broadcast_disabled(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, 30)) for doc_id in (*range(20), None)] + [
        (20, None)
    ]
    duplicates = [(doc_id + 100, text) for doc_id, text in rows[:5]]
    with changed_settings(spark, NO_BROADCAST_CONF):
        deduped_df = simhash.drop_near_duplicates(
            make_corpus(spark, rows + rows[-4:] * 30 + duplicates * 2)
        )
        assert_rows(deduped_df.select("doc_id", "text"), rows)


def test_toxicity_calibration_matches_with_and_without_label_broadcast(
    spark, stored_texts
):
    rng = random.Random(3)
    # Made-up insults. The second is harmless in the language of the even ids, whose threshold must therefore rise.
    examples = list(
        enumerate(
            [
                ("grunk", 1),
                ("grunk", 1),
                ("blorp", 0),
                ("blorp", 1),
                ("", 0),
                ("blorp", 1),
            ]
            * 200
        )
    )
    docs = make_corpus(
        spark,
        [
            (doc_id, f"{insult} n{rng.getrandbits(40)}")
            for doc_id, (insult, _) in examples
        ],
    )
    docs = docs.withColumn("lang", expr("if(doc_id % 2 = 0, 'de', 'en')"))
    labels = literal_table(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in examples],
        "doc_id long, toxic int",
    )
    broadcast_df, no_broadcast_df = (
        toxicity.classify_toxicity(docs, labels, max_broadcast_labels=limit)
        for limit in (len(examples), 0)
    )
    assert_rows(
        *(
            df.select("row.doc_id", "score", "threshold", "rejected")
            for df in (broadcast_df, no_broadcast_df)
        )
    )
    assert (
        broadcast_df.filter("row.lang = 'de'").first().threshold
        > toxicity.DEFAULT_THRESHOLD
    )
    plan = final_plan(broadcast_df.filter("NOT rejected").select("row.*"))
    assert (
        plan.count("ArrowEvalPython") == 1
        and count_shuffles_above(plan, TEXT_SCAN_PATTERN) == [0]
        and len(stored_texts) == 1
    )


def test_multi_index_benchmark_materializes_only_matches(spark, stored_texts):
    rng = random.Random(4)
    items = [generate_text(rng, 30) for _ in range(12)]
    contaminated_rows = [
        (100, " ".join(items)),
        (101, items[3]),
        (101, items[3]),
        (None, items[5]),
    ]
    docs = make_corpus(
        spark,
        [
            *((doc_id, generate_text(rng, 80)) for doc_id in range(60)),
            *contaminated_rows,
            (102, None),
            (103, ""),
        ],
    )
    benchmark = literal_table(spark, enumerate(items), "item_id long, text string")
    leaks_df = decontamination.find_leaks(docs, benchmark, index_bytes=1500)
    assert leaks_df.columns == [*docs.columns, "leaks"]
    rows = collect_tuples(leaks_df.select("doc_id", "leaks.item_id"))
    assert len(rows) == 66 and sum(item_ids == [] for _, item_ids in rows) == 62
    assert {doc_id: item_ids for doc_id, item_ids in rows if item_ids} == {
        100: list(range(12)),
        101: [3],
        None: [5],
    }
    plan = final_plan(leaks_df)
    assert (
        "ArrowEvalPython" not in plan
        and count_shuffles_above(plan, TEXT_SCAN_PATTERN) == [0]
        and len(stored_texts) == 1
    )
