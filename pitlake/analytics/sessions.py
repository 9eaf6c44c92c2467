"""Shared report helpers for combining race and sprint results and ordering races."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitlake.operators.columns import union_tagged
from pitlake.operators.sequences import Ordering
from pitlake.racing import SESSION_TYPES
from pitlake.sources.archive import Archive

ROUNDS_PER_BLOCK = 4096


def read_current_sessions(archive: Archive, *columns: str) -> DataFrame:
    """Union the current race and sprint rows, returning ``session_type``, the key and the given silver columns."""
    return union_tagged(
        {kind: archive.current(spec, *columns) for kind, spec in SESSION_TYPES.items()},
        "session_type",
    )


def build_race_ordering(
    group_cols: Sequence[str], then: Sequence[str] = ()
) -> Ordering:
    """Order each group by season and round, using blocks to spread a skewed driver, team or season across tasks."""
    season_cols = [] if "season" in group_cols else ["season"]
    return Ordering(
        group_cols,
        [*season_cols, "round", *then],
        block=[*season_cols, f"round DIV {ROUNDS_PER_BLOCK}"],
    )
