"""Cross-table consistency checks and business rule validation for the racing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, grouping

from pitlake.functions.outcomes import total_points
from pitlake.functions.text import normalize_spaces
from pitlake.operators.columns import union_tagged
from pitlake.operators.conform import (
    DedupStrategy,
    TableSpec,
    current_rows,
    validate_and_deduplicate,
)
from pitlake.plans.gold import build_region_lookup
from pitlake.racing import (
    CONSTRUCTORS,
    DRIVERS,
    RACE_KEY,
    RACES,
    RESULTS,
    SESSION_TYPES,
)
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import materialize
from pitlake.storage.sizing import is_large, sized_for


def reconcile_sessions(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare row counts and total points per season across bronze, the fact table and the current rows.

    Full-row deduplication retains redelivered results; ``excess_points`` measures the points they add.
    """
    stages = {"bronze": bronze, "current": current_rows(bronze, spec, "points")}
    if spec.dedup is DedupStrategy.ROW:
        stages["fact"] = validate_and_deduplicate(
            bronze.select(*spec.source.columns), spec
        )
    measures = []
    for name in ("bronze", "fact", "current"):
        stage_filter = f"stage = '{name if name in stages else 'current'}'"
        measures.append(expr(f"count_if({stage_filter}) AS {name}_rows"))
        measures.append(
            total_points(f"if({stage_filter}, points, NULL)").alias(f"{name}_points")
        )
    unioned = union_tagged(
        {name: df.select("season", "points") for name, df in stages.items()}, "stage"
    )
    return (
        unioned.groupBy("season")
        .agg(*measures)
        .withColumn("excess_points", expr("fact_points - current_points"))
    )


def find_race_rule_violations(results: DataFrame, races: DataFrame) -> DataFrame:
    """Validate current results and return one row per race and violated ``rule``, with an ``affected_rows`` count."""
    group_cols = ("race_date", "final_position", "driver_id")
    # Count each race's rows by date, by position and by driver in a single pass.
    counts = results.groupingSets(
        [[*RACE_KEY, column] for column in group_cols], *RACE_KEY, *group_cols
    ).agg(count("*").alias("rows"), (grouping("race_date") == 0).alias("by_date"))
    per_date = (
        counts.filter("by_date OR rows > 1 OR final_position = 1")
        .groupBy(*RACE_KEY, "race_date")
        .agg(
            expr("sum(rows) FILTER (WHERE by_date) AS entries"),
            expr("sum(if(final_position = 1, rows, 0)) AS winners"),
            expr(
                "sum(rows) FILTER (WHERE final_position IS NOT NULL AND rows > 1) AS sharing"
            ),
            expr(
                "sum(rows) FILTER (WHERE driver_id IS NOT NULL AND rows > 1) AS doubled"
            ),
        )
    )
    calendar = races.selectExpr(
        *RACE_KEY, "race_date AS calendar_date", "true AS scheduled"
    )
    rules = {
        "no_results": "if(sum(entries) IS NULL, 0L, NULL)",
        "not_in_calendar": "sum(entries) FILTER (WHERE scheduled IS NULL)",
        "date_mismatch": "sum(entries) FILTER (WHERE race_date != calendar_date)",
        "winner_count": "nullif(sum(winners), 1)",
        "shared_position": "sum(sharing)",
        "driver_twice": "sum(doubled)",
    }
    return (
        per_date.join(calendar, list(RACE_KEY), "full")
        .groupBy(*RACE_KEY)
        .agg(*(expr(count_expr).alias(rule) for rule, count_expr in rules.items()))
        .unpivot(list(RACE_KEY), list(rules), "rule", "affected_rows")
        .filter("affected_rows IS NOT NULL")
    )


def find_unmapped_nationalities(
    drivers: DataFrame, constructors: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Count drivers and constructors per unmapped nationality, and suggest a region by normalizing whitespace."""
    entities = {
        "drivers": drivers.select("nationality"),
        "constructors": constructors.select("nationality"),
    }
    count_exprs = (expr(f"count_if(holder = '{name}') AS {name}") for name in entities)
    nationality_counts = (
        union_tagged(entities, "holder").groupBy("nationality").agg(*count_exprs)
    )
    suggestions = lookup.selectExpr(
        "nationality AS tidied", "region AS suggested_region"
    )
    return (
        nationality_counts.join(lookup, "nationality", "left_anti")
        .withColumn("tidied", normalize_spaces("nationality"))
        .join(suggestions, "tidied", "left")
        .drop("tidied")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and points for races and sprints between bronze and the fact table.

    For a large archive, the totals are materialized eagerly with tasks sized to avoid spilling.
    """
    archive = Archive(spark, data_dir)
    sessions = {
        name: reconcile_sessions(archive.raw(spec.source), spec)
        for name, spec in SESSION_TYPES.items()
    }
    totals = union_tagged(sessions, "session_type")
    with sized_for(totals):
        return materialize(totals) if is_large(totals) else totals


def race_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report races whose results conflict with the calendar or are internally inconsistent."""
    archive = Archive(spark, data_dir)
    results = archive.current(RESULTS, "race_date", "final_position")
    return find_race_rule_violations(results, archive.current(RACES, "race_date"))


def unmapped_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nationalities that have no region in the dimension tables."""
    archive = Archive(spark, data_dir)
    return find_unmapped_nationalities(
        archive.current(DRIVERS, "nationality"),
        archive.current(CONSTRUCTORS, "nationality"),
        build_region_lookup(archive.nationality_regions()),
    )
