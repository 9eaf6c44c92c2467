"""End-to-end tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from pitlake.storage.scratch import materialize
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text, table
from tests.support import assert_rows, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, documents, labels, benchmark_items):
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 30)
    toxic_ids = set(range(0, 600, 6))
    # The insult and the credential are made up for the test.
    texts = {
        doc_id: generate_text(rng, 60) + " grunk" * (doc_id in toxic_ids)
        for doc_id in range(600)
    }
    texts |= {
        700: texts[1],
        701: texts[1].upper(),
        702: None,
        703: "",
        704: generate_text(rng, 100_000),
    }
    texts |= {
        705: texts[704] + " more",
        706: f"{generate_text(rng, 50)} {benchmark_item}",
        707: "é password=hunter2hunter2 end",
    }
    documents = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    documents += [documents[2], (None, generate_text(rng, 40), None, None, None)]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(500)]
    data_dir = write_tables(spark, tmp_path, documents, labels, [(1, benchmark_item)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = docs.schema
    expected = [row + ("extra",) * len(CONFLICTING_COLUMN_NAMES) for row in documents]
    redacted_row = (707, "é password=<SECRET> end", "en", "web", 23)
    expected_transforms = [
        lambda rows: [row for row in rows if row[0] not in toxic_ids],
        lambda rows: [row for row in set(rows) if row[0] not in (700, 701, 703, 705)],
        lambda rows: [row for row in rows if row[0] != 706],
        lambda rows: [redacted_row + row[5:] if row[0] == 707 else row for row in rows],
    ]
    for (_, stage), transform in zip(corpus_pipeline.STAGES, expected_transforms):
        docs = materialize(stage(spark, docs, data_dir))
        expected = transform(expected)
        assert docs.schema == schema
        assert_rows(docs, expected)
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert_rows(encoded_df.select(*schema.names), expected)
    for text, ids, n_tokens, round_trips in collect_tuples(
        encoded_df.select("text", "token_ids", "n_tokens", "round_trips")
    ):
        assert round_trips and n_tokens == len(ids) and bool(ids) == bool(text)


def test_every_stage_preserves_extra_columns_of_any_name_and_type(spark, tmp_path):
    rng = random.Random(2)
    texts = [generate_text(rng, 60) for _ in range(20)]
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        spark, tmp_path, [*documents, documents[1]], [(1, 0)], [(1, texts[0])]
    )
    extra_names = "Threshold REJECTED digest count one_stays _place phrase words token a.b row.text back`tick *".split()
    extra_columns = [lit(name).alias(name) for name in extra_names]
    extra_columns += [
        expr("map('key', doc_id) AS `two words`"),
        expr("struct(source AS text) AS nested"),
    ]
    docs = materialize(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("*", *extra_columns)
    )
    columns = docs.columns
    expected = sorted(map(tuple, docs.collect()), key=lambda row: row[0])[2:]

    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns[: len(columns)] == columns
    assert (
        sorted((row[: len(columns)] for row in docs.collect()), key=lambda row: row[0])
        == expected
    )


@pytest.mark.parametrize("documents", [[], [(None,) * 5] * 2])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, documents):
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents, [], [(1, "some item")])
    )
    assert_rows(
        encoded_df.select("doc_id", "text", "n_tokens"),
        [(None, None, 0)] * bool(documents),
    )
