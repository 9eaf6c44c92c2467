"""Test that reconciling large layers shuffles only duplicate keys and aggregates."""

from __future__ import annotations

from pitlake.quality.consistency import layer_reconciliation, reconcile_sessions
from pitlake.racing import RESULTS
from pitlake.session import changed_settings
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
}


def test_only_duplicate_keys_are_shuffled(large, archive):
    totals_df = reconcile_sessions(archive.raw(RESULTS.source), RESULTS)
    assert count_shuffled_rows(totals_df, "driverId") <= 8
    assert_rows(totals_df, [(2024, 504, 507.0, 502, 504.0, 501, 503.0, 1.0)])


def test_reconciliation_task_count_scales_with_input_size(large, archive, monkeypatch):
    monkeypatch.setattr("pitlake.storage.sizing.task_count", lambda df: 37)
    sc = large.sparkContext
    tracker = large.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "reconciliation")
    try:
        with changed_settings(large, NO_COALESCE_CONF):
            totals_df = layer_reconciliation(large, archive.root).select(
                "session_type", "fact_rows", "current_rows"
            )
            assert_rows(totals_df, [("RACE", 502, 501), ("SPRINT", 501, 501)])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("reconciliation"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 37 in {stage.numTasks for stage in stages if stage}
