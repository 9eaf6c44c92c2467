"""Test that a large refresh compresses its landing files and shuffles only rows with duplicate keys."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from pitlake.operators.conform import conform
from pitlake.operators.dedup import deduplicate_by_precedence
from pitlake.racing import RESULTS, SPRINTS, TABLES
from pitlake.session import changed_settings
from pitlake.sources.archive import Archive
from pitlake.sources.delivery import deliver_archive
from pitlake.storage.sizing import sized_for
from tests.large.support import LARGE_INPUT_CONF, count_shuffled_rows
from tests.support import assert_rows, collect_tuples


@pytest.mark.parametrize(
    "source", [RESULTS.source, SPRINTS.source], ids=lambda source: source.name
)
def test_large_delivery_is_compressed_and_round_trips(large, archive, tmp_path, source):
    landing = deliver_archive(archive, [source], str(tmp_path))
    assert {path.suffix for path in Path(landing.root).rglob("part-*")} == {".gz"}
    assert_rows(landing.read(source).select(*source.columns), archive.raw(source))


def test_rows_with_unique_keys_are_not_shuffled(large, archive):
    assert (
        count_shuffled_rows(conform(archive.raw(RESULTS.source), RESULTS), "status")
        <= 4
    )


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_large_input_conform_matches_default_plan(spark, awkward_dir, spec):
    raw_df = Archive(spark, awkward_dir).raw(spec.source)
    expected = collect_tuples(conform(raw_df, spec))
    with changed_settings(spark, LARGE_INPUT_CONF):
        assert_rows(conform(raw_df, spec), expected)


def test_deduplication_is_correct_with_saturated_bloom_filter(large, monkeypatch):
    monkeypatch.setattr("pitlake.operators.prefilter._MAX_BLOCKS", 1)
    df = large.range(1200).selectExpr("id % 1000 AS key", "id")
    assert_rows(
        deduplicate_by_precedence(df, ["key"], ["id"]),
        [(i % 1000, i) for i in range(200, 1200)],
    )


def test_overlapping_sizing_contexts_restore_session_conf(large):
    original_conf, (first, second) = large.conf.getAll, (
        sized_for(large.range(count)) for count in (10**8, 10**9)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert large.conf.getAll != original_conf
    assert large.conf.getAll == original_conf


def test_results_redelivered_in_another_file_are_not_shuffled(large, archive):
    raw_df = archive.raw(RESULTS.source)
    conformed_df = conform(
        raw_df.union(
            raw_df.withColumn("file_name", concat(lit("again_"), "file_name"))
        ),
        RESULTS,
    )
    assert (
        count_shuffled_rows(conformed_df, "status") <= 4
        and conformed_df.count() == 2 * 502
    )
