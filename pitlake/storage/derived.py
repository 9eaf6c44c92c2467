"""Incremental refresh of derived tables from their input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from pitlake.storage.table import Table, Version


def refresh_derived(
    target: Table,
    inputs: Mapping[str, Table],
    build: Callable[[Mapping[str, DataFrame]], DataFrame],
) -> None:
    """Refresh ``target`` to match ``build(inputs)``, recomputing only the partitions whose inputs have changed.

    ``build`` must compute each partition from the same partition of its inputs. The target records the input
    versions it was built from, so the next run catches up on any refresh that an earlier run missed.
    """
    target_version = target.latest()
    input_versions = {table: table.version() for table in inputs.values()}
    stale_partitions = _find_stale_partitions(
        target_version, input_versions, target.partition_by
    )
    if stale_partitions is not None and not stale_partitions:
        return
    refreshed_df = build(
        {
            name: table.read(stale_partitions, input_versions[table])
            for name, table in inputs.items()
        }
    )
    version_numbers = {
        table.path: version.number for table, version in input_versions.items()
    }
    if stale_partitions is None:
        target.overwrite(refreshed_df, marks=version_numbers)
    else:
        target.replace_partitions(refreshed_df, stale_partitions, marks=version_numbers)
    # Refresh again after a concurrent commit: it may have used newer inputs, whose changes must not be lost.
    if target.version().number > (target_version.number if target_version else 0) + 1:
        refresh_derived(target, inputs, build)


def _find_stale_partitions(
    target_version: Version | None,
    input_versions: Mapping[Table, Version],
    partition_by: str | None,
) -> set | None:
    """Return the partitions to recompute, or None if a full refresh is required."""
    if (
        target_version is None
        or target_version.partition_by != partition_by
        or set(target_version.marks) != {table.path for table in input_versions}
    ):
        return None
    stale_partitions = set()
    for table, current_version in input_versions.items():
        changed_partitions = current_version.partitions_changed_since(
            table.version(target_version.marks[table.path])
        )
        if changed_partitions is None or (
            changed_partitions and current_version.partition_by != partition_by
        ):
            return None
        stale_partitions |= changed_partitions
    return stale_partitions
