"""Tests for table specs, conformance and the star schema, using hand-written rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from pitlake.errors import SchemaMismatchError, SpecError
from pitlake.functions.text import title_case
from pitlake.functions.values import parse_day
from pitlake.operators.columns import rename_columns, union_by_name
from pitlake.operators.conform import DedupStrategy, TableSpec, conform, current_rows
from pitlake.plans import gold, silver
from pitlake.plans.regions import default_regions
from pitlake.racing import CIRCUITS, DRIVERS, RESULTS, SPRINTS, TABLES
from pitlake.sources.archive import Archive
from pitlake.sources.spec import Format, Source
from tests.archives import result, write_archive
from tests.support import assert_rows, collect_tuples


def apply_to_texts(spark, column_fn, cases):
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    return dict(collect_tuples(df.select("text", column_fn(col("text")))))


def test_title_case_capitalises_after_spaces_only(spark):
    cases = {
        "ARGENTINE-ITALIAN": "Argentine-italian",
        "o'neil gp": "O'neil Gp",
        " é  ŁB ": " É  Łb ",
    }
    cases |= {"": "", None: None}
    assert apply_to_texts(spark, title_case, cases) == cases


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "2024",
        "0000-01-01",
        "",
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        None: None,
        **dict.fromkeys(invalid_dates),
    }
    assert apply_to_texts(spark, parse_day, cases) == cases


def test_rename_columns_does_not_chain_and_rejects_invalid_mappings(spark):
    df = spark.sql("SELECT 1 a, 2 b")
    assert rename_columns(df, {"A": "b", "b": "c"}).columns == ["b", "c"]
    for renames in ({"missing": "x"}, {"a": "B"}):
        with pytest.raises(SpecError):
            rename_columns(df, renames)


def test_union_by_name_aligns_columns_and_rejects_schema_mismatch(spark):
    df = spark.sql("SELECT 1 a, 2 b")
    assert_rows(union_by_name([df, df.select("b", "a")]), [(1, 2), (1, 2)])
    with pytest.raises(SchemaMismatchError, match="b, c"):
        union_by_name([df, df.toDF("a", "c")])


@pytest.mark.parametrize(
    "change",
    [
        {"drop": ["link"]},
        {"rename": {"name": "circuit_name"}},
        {"title_case": ["circuit_name"]},
        {"rename": {"lat": "country"}},
        {"title_case": ["circuitId"]},
        {"drop": ["lat"]},
        {"partition_by": "country"},
        {"dedup": DedupStrategy.ROW},
    ],
)
def test_rejects_invalid_table_spec(change):
    with pytest.raises(SpecError):
        replace(CIRCUITS, **change)


@pytest.mark.parametrize(
    "change",
    [{"key": ["id"]}, {"key": []}, {"tie_break": ["age"]}, {"folders": ["country"]}],
)
def test_rejects_invalid_source_spec(change):
    with pytest.raises(SpecError):
        replace(CIRCUITS.source, **change)


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_column_pruning_does_not_change_deduplicated_values(spark, awkward_dir, spec):
    raw_df = Archive(spark, awkward_dir).raw(spec.source)
    conformed_df = conform(raw_df, spec.keyed())
    for column in [name for name in spec.columns if name not in spec.key][::2]:
        assert_rows(
            current_rows(raw_df, spec, column), conformed_df.select(*spec.key, column)
        )


def test_explicit_tie_break_also_determines_unlisted_columns(spark):
    source = Source(
        "stops",
        Format.CSV,
        {"id": "int", "crew": "string", "lap": "int"},
        key=["id"],
        tie_break=["lap"],
    )
    df = spark.createDataFrame(
        [(1, "z", 1, "b1"), (1, "a", 2, "b1"), (1, "b", 2, "b1")], list(source.columns)
    )
    assert_rows(current_rows(df, TableSpec(source), "crew"), [(1, "b")])


def test_fact_keeps_conflicting_results_but_deduplicates_sprints_by_key(
    spark, tmp_path, warehouse
):
    def make_rows(*entries):
        return [
            result(driver, position=position, points=points)
            for driver, position, points in entries
        ]

    data_dir = write_archive(
        tmp_path / "archive",
        raw_results=make_rows(
            ("d1", 1, 25),
            ("d1", 1, 25),
            ("d2", 3, 15),
            ("d3", 4, 0.5),
            ("d4", None, 0),
            ("d4", 12, None),
            (None, 2, 8),
        ),
        raw_sprints=make_rows(("d1", 2, 7), ("d1", 2, 6), (None, 1, 8)),
    )
    fact_df = gold.fact_session_results(spark, data_dir)
    assert_rows(
        fact_df.select(
            "session_type", "driver_id", "points", "is_win", "is_podium", "has_points"
        ),
        [
            ("RACE", "d1", 25.0, True, True, True),
            ("RACE", "d2", 15.0, False, True, True),
            ("RACE", "d3", 0.5, False, False, True),
            ("RACE", "d4", 0.0, None, None, False),
            ("RACE", "d4", None, False, False, None),
            ("SPRINT", "d1", 7.0, False, True, True),
        ],
    )
    assert_rows(
        gold.sql_season_slice(spark, data_dir, "is_win").select("driver_id"), [("d1",)]
    )
    sprints = Archive(spark, data_dir).read(SPRINTS.source)
    assert (
        silver.report_dropped_rows(
            sprints, silver.rebuild_silver(sprints, warehouse, SPRINTS)
        )
        == 2
    )


def test_fact_rejects_sessions_with_mismatched_columns(spark, small_dir):
    results = conform(Archive(spark, small_dir).raw(RESULTS.source), RESULTS)
    with pytest.raises(SchemaMismatchError, match="final_position"):
        gold.session_fact(
            {
                "RACE": results,
                "SPRINT": results.withColumnRenamed("final_position", "place"),
            }
        )


def test_silver_keeps_lineage_and_overwrites_schema_only_where_allowed(
    spark, small_dir, warehouse
):
    archive = Archive(spark, small_dir)
    for spec in TABLES:
        warehouse.table("silver", spec.name).overwrite(
            spark.sql("SELECT 1 AS outdated")
        )
        if spec in (DRIVERS, RESULTS):
            silver_df = silver.rebuild_silver(
                archive.read(spec.source), warehouse, spec
            ).read()
            assert (
                silver_df.dropna(subset=["ingestion_timestamp", "source_file"]).count()
                == silver_df.count()
                > 0
            )
        else:
            with pytest.raises(SchemaMismatchError):
                silver.rebuild_silver(archive.read(spec.source), warehouse, spec)


def test_default_regions_match_title_cased_nationalities(spark):
    regions = default_regions(spark)
    title_cased_df = regions.filter(title_case("nationality") == col("nationality"))
    assert title_cased_df.select("nationality").distinct().count() == 45
    people = spark.createDataFrame(
        [("ARGENTINE-ITALIAN",), ("new zealander",), ("martian",)], "nationality string"
    )
    enriched_df = gold.with_region(
        people.withColumn("nationality", title_case("nationality")), regions
    )
    assert_rows(
        enriched_df,
        [
            ("Argentine-italian", "Europe"),
            ("New Zealander", "Oceania"),
            ("Martian", None),
        ],
    )
