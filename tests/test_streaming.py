"""Tests that streaming jobs neither lose nor duplicate records, even when Spark replays a micro-batch."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from pitlake.racing import CIRCUITS, RESULTS, SPRINTS
from pitlake.sources.literal import literal_table
from pitlake.streaming import loads, sinks, totals
from tests.archives import INVALID_JSON_LINES, result
from tests.support import assert_rows, write_landing_files


class StreamingHarness:
    """Writes files to a landing directory and runs checkpointed jobs until all available input is processed."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.delivered = 0
        self.landing = write_landing_files(
            spark,
            folder,
            {f"{name}/_empty": "" for name in ("results", "sprints", "circuits")},
        )

    def deliver(self, source, text, batch_id="b1"):
        self.delivered += 1
        partition_dir = f"{source.name}/batch_id={batch_id}" + (
            "/file_name=f" if source.tracks_files else ""
        )
        write_landing_files(
            self.spark, self.folder, {f"{partition_dir}/{self.delivered}": text}
        )
        return self.folder / "landing" / partition_dir / str(self.delivered)

    def deliver_result(self, source, batch_id, **fields):
        self.deliver(source, json.dumps(result("a", **fields)), batch_id)

    def drain(self, job):
        sinks.start(
            self.spark, job.trigger(availableNow=True), str(self.folder / "progress")
        ).awaitTermination()


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def crash_once_after(monkeypatch, table, method_name):
    """Patch a write method to fail once after a successful write, before Spark commits the checkpoint."""
    original_write = getattr(table, method_name)

    def write_then_fail(*args, **kwargs):
        monkeypatch.setattr(table, method_name, original_write)
        original_write(*args, **kwargs)
        raise RuntimeError("killed")

    monkeypatch.setattr(table, method_name, write_then_fail)


def test_replayed_micro_batch_is_appended_exactly_once(
    spark, rig, warehouse, monkeypatch
):
    table = warehouse.table("gold", "feed")
    constructors_df = literal_table(
        spark,
        [],
        "constructor_id string, constructor_name string, nationality_region string",
    )
    job = loads.append_enriched_outcomes(
        rig.landing.stream(RESULTS.source), constructors_df, table
    )
    rig.deliver_result(RESULTS.source, "b1", position=1)
    crash_once_after(monkeypatch, table, "append")
    with pytest.raises(Exception, match="killed"):
        rig.drain(job)
    rig.drain(job)
    rig.deliver_result(RESULTS.source, "b2", position=1)
    rig.deliver_result(RESULTS.source, "b2", position=None)
    rig.drain(job)
    assert_rows(
        table.read().select("final_position", "is_win"), [(1, True), (None, None)]
    )


def test_correction_retracts_points_and_late_stale_record_is_ignored(
    rig, warehouse, monkeypatch
):
    counted_table = warehouse.table("silver", "counted", "season")
    points_table = warehouse.table("gold", "points", "season")
    job = totals.track_constructor_points(
        rig.landing.stream(RESULTS.source), counted_table, points_table
    )
    rig.deliver_result(RESULTS.source, "b2", position=1, points=25)
    rig.drain(job)
    assert_rows(points_table.read(), [(2024, "team", 1, 1, 1, 25.0)])
    rig.deliver_result(RESULTS.source, "b3")
    crash_once_after(monkeypatch, points_table, "replace_partitions")
    with pytest.raises(Exception, match="killed"):
        rig.drain(job)
    rig.deliver_result(RESULTS.source, "b1", position=2, points=18)
    rig.drain(job)
    assert_rows(points_table.read(), [(2024, "team", 1, 0, 0, 0.0)])


def test_sprint_race_join_waits_for_both_sides_and_upserts_corrections(rig, warehouse):
    table = warehouse.table("gold", "weekends", "season")
    job = totals.pair_sprint_and_race_outcomes(
        rig.landing.stream(SPRINTS.source), rig.landing.stream(RESULTS.source), table
    )
    steps = [
        (RESULTS.source, "b2", {"position": 1, "points": 25}, []),
        (SPRINTS.source, "b1", {"position": 2, "points": 7}, [(2, 1, 32.0)]),
        (RESULTS.source, "b3", {}, [(2, None, 7.0)]),
    ]
    for source, batch_id, fields, expected in steps:
        rig.deliver_result(source, batch_id, **fields)
        rig.drain(job)
        assert_rows(
            table.read().select("sprint_position", "race_position", "weekend_points"),
            expected,
        )


def test_ingests_file_with_old_modification_time(rig, warehouse):
    source = CIRCUITS.source
    table = warehouse.table("bronze", "circuits", "batch_id")
    job = sinks.append_sink(rig.landing.stream(source), table)
    rig.deliver(source, ",".join(source.fields) + "\nnew,,,,,,")
    rig.drain(job)
    os.utime(
        rig.deliver(source, ",".join(source.fields) + "\nold,,,,,,", "01"), (1e9, 1e9)
    )
    rig.drain(job)
    assert_rows(
        table.read().select("circuitId", "batch_id"), [("new", "b1"), ("old", "01")]
    )


# These inputs are intentionally malformed.
@pytest.mark.parametrize(
    ("source", "text"),
    [
        *(
            (RESULTS.source, text)
            for text in ('{"grid":1}\n{"grid":"pole"}', *INVALID_JSON_LINES)
        ),
        (
            CIRCUITS.source,
            ",".join(CIRCUITS.source.fields) + '\na,,,,,,"open\nb,,,,,,\n',
        ),
    ],
)
def test_malformed_record_fails_stream_without_writing_rows(
    spark, rig, warehouse, source, text
):
    table = warehouse.table("bronze", source.name, "batch_id")
    rig.deliver(source, text)
    with pytest.raises(Exception, match="malformed or mistyped"):
        rig.drain(sinks.append_sink(rig.landing.stream(source), table))
    assert table.read().isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_long_running_stream_cleans_up_superseded_data_files(rig, warehouse):
    table = warehouse.table("silver", "results", "season")
    for laps in range(20):
        rig.deliver_result(RESULTS.source, "b1", laps=laps)
    rig.drain(
        loads.upsert_current_rows(
            rig.landing.stream(RESULTS.source, files_per_increment=1), table, RESULTS
        )
    )
    assert_rows(table.read().select("completed_laps"), [(19,)])
    assert table.version().number == 21
    assert len(list(Path(warehouse.silver, "results", "data").iterdir())) == 3
