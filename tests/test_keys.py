"""Tests for stable dimension surrogate keys and for resolving duplicate drivers to master ids."""

from __future__ import annotations

import pyarrow as pa
import pytest

from pitlake.operators.conform import conform
from pitlake.plans import identity, star
from pitlake.racing import DRIVERS, RESULTS
from pitlake.sources.archive import Archive
from tests.archives import read_table, result, write_archive
from tests.support import (
    assert_rows,
    expected_current_results,
    connect_duckdb,
    collect_tuples,
)

MEMBERS_SQL = """
WITH sessions AS (
    SELECT * FROM (FROM raw_results UNION ALL BY NAME FROM raw_sprints)
    WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL
), sightings AS (
    SELECT 'drivers' AS dimension, driverId AS id, batch_id, concat_ws(' ', name.givenName, name.familyName) AS name,
           row_number() OVER (ORDER BY batch_id DESC, name.givenName DESC, name.familyName DESC) AS place
    FROM raw_drivers
    UNION ALL SELECT 'constructors', constructorId, batch_id, name,
           row_number() OVER (ORDER BY batch_id DESC, url DESC, name DESC)
    FROM raw_constructors
    UNION ALL SELECT unnest(['drivers', 'constructors']), unnest([driverId, constructorId]), batch_id, NULL, NULL
    FROM sessions
)
SELECT dimension, id, min(batch_id), count(place) = 0, first(name ORDER BY place)
FROM sightings WHERE id IS NOT NULL GROUP BY ALL
"""


def driver(
    driver_id, given_name=None, family_name=None, birth_date=None, batch_id="b1"
):
    name = {"givenName": given_name, "familyName": family_name}
    return {
        "driverId": driver_id,
        "name": name,
        "dateOfBirth": birth_date,
        "batch_id": batch_id,
    }


def test_every_member_has_dimension_record_and_fact_rows(spark, data_dir):
    sessions = [
        row
        for name in ("raw_results", "raw_sprints")
        for row in expected_current_results(data_dir, name)
    ]
    points_by_member = {}
    for row in sessions:
        for member in (
            ("drivers", row["driverId"]),
            ("constructors", row["constructorId"]),
        ):
            points_by_member.setdefault(member, []).append(row["points"] or 0.0)
    members = collect_tuples(pa.table(connect_duckdb(data_dir).sql(MEMBERS_SQL)))
    actual_df = star.star_keyed_load(spark, data_dir)
    totals = (
        (len(points), sum(points, 0.0))
        for points in (points_by_member.get(member[:2], []) for member in members)
    )
    assert_rows(
        actual_df.drop("member_key"),
        [member + total for member, total in zip(members, totals)],
    )
    assert actual_df.select(
        "dimension", "member_key"
    ).dropna().distinct().count() == len(members)
    assert bool(members) == bool(read_table(data_dir, "raw_results"))


def test_late_arriving_member_keeps_surrogate_key_and_reruns_are_idempotent(
    spark, tmp_path, warehouse
):
    results = [
        result("a", "b1", points=1),
        result("a", "b2", points=2),
        result("b", "b2"),
    ]
    data_dir = write_archive(
        tmp_path / "in",
        raw_results=results,
        raw_drivers=[driver("a", "Ann", batch_id="b2")],
    )

    def load(batch_id):
        star.load_star(Archive(spark, data_dir), warehouse, batch_id)
        members_df = warehouse.read("gold", "star_drivers")
        return {
            row[0]: row[1:]
            for row in collect_tuples(
                members_df.select("member_id", "member_key", "member_name")
            )
        }

    key, name = load("b1")["a"]
    assert name is None
    updated_members = load("b2")
    assert updated_members["a"] == (key, "Ann") and load("b1") == updated_members
    assert_rows(
        star.star_fact(warehouse).read().select("driver_key", "points"),
        [(key, 2.0), (updated_members["b"][0], None)],
    )
    dim_table = warehouse.table("gold", "star_drivers")
    dim_table.overwrite(dim_table.read().filter("member_id = 'a'"))
    with pytest.raises(RuntimeError, match="finds 0 drivers"):
        load("b1")


def test_transitive_fuzzy_matches_resolve_to_one_master_id(spark, tmp_path, warehouse):
    birth_date = "1990-02-28"
    drivers = [
        driver("m", "Zoë", "Lee", birth_date),
        driver("n", "zoe L", "ee", birth_date),
        driver("o", None, "Zoelees", birth_date),
    ]
    drivers += [
        driver("p", "Zoë", "Lee", "1990-02-27"),
        driver("q", "Zeo", "Lee", birth_date),
    ]
    drivers += [driver(driver_id, "Ann", None, "1990-02-30") for driver_id in "rs"]
    drivers += [driver(driver_id, " ", "", birth_date) for driver_id in "tu"]
    results = [
        result(" O", "b1", points=1),
        result("n", "b2"),
        result("", "b1"),
        result(" ", "b1"),
    ]
    archive = Archive(
        spark, write_archive(tmp_path / "in", raw_results=results, raw_drivers=drivers)
    )
    master_id_table, merged_table = identity.publish_identities(
        archive.current(DRIVERS, "driver_name", "date_of_birth"),
        conform(archive.raw(RESULTS.source), RESULTS.keyed()),
        warehouse,
    )
    unmatched_ids = [*"pqrstu", "", " "]
    assert dict(collect_tuples(master_id_table.read())) == dict.fromkeys(
        ["m", "n", "o", " O"], "m"
    ) | dict(zip(unmatched_ids, unmatched_ids))
    merged_df = merged_table.read().select("driver_id", "original_driver_id", "points")
    assert_rows(merged_df, [("m", "n", None), ("", "", None), (" ", " ", None)])
