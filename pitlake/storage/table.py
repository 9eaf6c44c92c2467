"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes the old files before it has written the new ones, so one bad record can empty
a table. Here Spark always writes to a new directory, and a small numbered manifest then lists the directories
that make up the table::

    <table>/data/write_id=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Readers see only what the latest manifest lists, so partial or failed writes are never visible. Files are
immutable, and a writer deletes only directories that it wrote itself.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitlake.errors import PartitionError, SchemaMismatchError
from pitlake.operators.columns import quoted
from pitlake.storage import files
from pitlake.storage.schema import align_to_schema
from pitlake.storage.sizing import is_large, sized_for

_WRITE_ID = "write_id"
_MAX_REWRITE_ATTEMPTS = 10
_REWRITE_LOCKS: dict[str, threading.Lock] = {}

Watermarks = Mapping[str, int]


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``marks`` holds the high-water mark of each of the table's inputs. These are committed atomically with
    the data, so a restarted job can tell what it has already processed.
    """

    number: int
    schema: StructType
    partition_by: str | None
    folders: list[str] = field(default_factory=list)
    marks: Watermarks = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[object] | None) -> list[str]:
        """Return the directories for the given partition values, or all directories for None."""
        if partitions is None:
            return self.folders
        names = {
            files.partition_folder(self.partition_by, value)
            for value in partitions
            if self.partition_by
        }
        return [folder for folder in self.folders if folder.rpartition("/")[2] in names]

    def partitions_changed_since(self, previous: Version) -> set[str | None] | None:
        """Return the partitions whose files changed since ``previous``, or None if any row may have changed."""
        changed = set(self.folders) ^ set(previous.folders)
        if changed and (
            self.partition_by is None or self.partition_by != previous.partition_by
        ):
            return None
        return {files.partition_value(folder) for folder in changed}


class Table:
    """A versioned table. ``partition_by`` applies to writes; reads use the partitioning in the manifest.

    Partitioned writes first rebalance by the partition column, which avoids small files and splits skewed
    partitions. ``presorted`` skips that shuffle for input that is already clustered by partition.
    Large inputs skip it too, as each task has enough rows to produce well-sized files.
    ``on_publish`` is called with the table after each successful commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        presorted: bool = False,
        on_publish: Callable[[Table], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = files.qualified(spark, path)
        self.partition_by = partition_by
        self._presorted = presorted
        self._on_publish = on_publish
        self._newest: Version | None = None
        self._own_folders: dict[str, files.ManagedFolder] = {}

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if the table does not exist."""
        cached = self._newest
        # Version numbers are contiguous, so an exponential search finds the latest without listing every manifest.
        number, step = cached.number if cached else 0, 1
        while step:
            if files.exists(self.spark, self._version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number and (cached is None or number > cached.number):
            cached = self._newest = self.version(number)
        return cached

    def version(self, number: int | None = None) -> Version:
        """Return the given version (numbered from 1), or the latest by default."""
        if number is None:
            latest = self.latest()
            if latest is None:
                raise FileNotFoundError(f"there is no table at {self.path}")
            return latest
        path = self._version_path(number)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"{self.path} has no version {number}")
        manifest = json.loads(files.read_text(self.spark, path))
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.latest() is not None

    def read(
        self, partitions: Collection[object] | None = None, state: Version | None = None
    ) -> DataFrame:
        """Read the table or selected partitions at the snapshot ``state``, which defaults to the latest version."""
        state = state or self.version()
        if partitions and state.partition_by is None:
            raise PartitionError(f"{self.path} is not partitioned")
        return self._scan(state, state.folders_of(partitions))

    def partitions(self) -> set[str | None]:
        """Return the current partition values as strings."""
        snapshot = self.version()
        return (
            {files.partition_value(folder) for folder in snapshot.folders}
            if snapshot.partition_by
            else set()
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Version(1, schema.toNullable(), self.partition_by))

    def create_from(self, df: DataFrame) -> bool:
        """Create the table from ``df``. If it already exists, leave it unchanged and return False."""
        return not self.exists() and self._publish(replace(self._write(df), number=1))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column, if any, unless the input is presorted or large."""
        skip_shuffle = self._presorted or self.partition_by is None or is_large(df)
        return df if skip_shuffle else df.hint("rebalance", self.partition_by)

    def overwrite(
        self,
        df: DataFrame,
        *,
        replace_schema: bool = False,
        marks: Watermarks | None = None,
    ) -> None:
        """Replace all rows. An incompatible schema is rejected unless ``replace_schema`` is set."""
        self._commit(self._write(df, fit=not replace_schema), None, marks)

    def append(self, df: DataFrame, *, marks: Watermarks | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(self._write(df), (), marks)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[object],
        *,
        marks: Watermarks | None = None,
    ) -> None:
        """Overwrite the given partitions, clearing any with no new rows. Raise if ``df`` has rows outside them."""
        self._commit(
            _require_within_partitions(self._write(df), partitions), partitions, marks
        )

    def drop_partitions(self, partitions: Collection[object]) -> None:
        """Drop the given partitions from the table."""
        self._commit(
            Version(0, self.version().schema, self.partition_by), partitions, None
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[object] | None = None,
    ) -> None:
        """Rewrite the given partitions, or the whole table, by applying ``transform`` to the existing rows.

        The result is not shuffled, so retained rows are written by the task that reads them; rebalance new rows with
        ``gathered``. A lock serializes rewrites across threads. If another application concurrently modifies the same
        partitions, the transform is retried on the new version, so neither update is lost.
        """
        with _REWRITE_LOCKS.setdefault(self.path, threading.Lock()):
            for _ in range(_MAX_REWRITE_ATTEMPTS):
                base = self.version()
                scope = partitions if base.partition_by == self.partition_by else None
                folders = base.folders_of(scope)
                staged = _require_within_partitions(
                    self._write(transform(self._scan(base, folders)), gather=False),
                    scope,
                )
                if self._commit(staged, scope, None, expected=folders):
                    return
        raise RuntimeError(
            f"{self.path} kept changing during {_MAX_REWRITE_ATTEMPTS} attempts to rewrite it"
        )

    def free_superseded(self, spared_states: int = 3) -> None:
        """Vacuum directories written by this instance that no retained version references. Call between writes.

        Otherwise a stream would leave a stale copy behind for every micro-batch. A scan stays valid while it is
        fewer than ``spared_states`` versions behind.
        """
        latest_number = self.version().number
        retained = map(
            self.version,
            range(max(latest_number - spared_states, 0) + 1, latest_number + 1),
        )
        referenced = {
            folder.partition("/")[0]
            for snapshot in retained
            for folder in snapshot.folders
        }
        for name in self._own_folders.keys() - referenced:
            self._own_folders.pop(name).remove()

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _scan(self, state: Version, folders: list[str]) -> DataFrame:
        if not folders:
            # Use a file scan so metadata columns stay available; limit(0) tells the optimizer it is empty.
            return (
                self.spark.read.schema(state.schema)
                .parquet(files.escape_glob(self._version_path(1)))
                .limit(0)
            )
        paths = [files.escape_glob(f"{self.path}/data/{folder}") for folder in folders]
        if state.partition_by is None:
            return self.spark.read.schema(state.schema).parquet(*paths)
        reader = self.spark.read.schema(
            StructType(list(state.schema)).add(_WRITE_ID, "string")
        )
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.selectExpr(*map(quoted, state.schema.names))

    def _write(self, df: DataFrame, fit: bool = True, gather: bool = True) -> Version:
        """Stage ``df`` in a new directory and return an uncommitted version, numbered 0."""
        current = self.latest()
        if current and fit:
            df = align_to_schema(df, current.schema)
        folder = files.ManagedFolder(self.spark, f"{self.path}/data", f"{_WRITE_ID}=")
        self._own_folders[folder.name] = folder
        with sized_for(df):
            if self.partition_by is None:
                df.write.parquet(folder.path)
                return Version(0, df.schema.toNullable(), None, [folder.name])
            (self.gathered(df) if gather else df).write.partitionBy(
                self.partition_by
            ).parquet(folder.path)
        folders = [
            f"{folder.name}/{name}"
            for name in files.list_names(self.spark, folder.path)
        ]
        return Version(0, df.schema.toNullable(), self.partition_by, folders)

    def _commit(
        self,
        staged: Version,
        partitions_to_replace: Collection[object] | None,
        marks: Watermarks | None,
        expected: list[str] | None = None,
    ) -> bool:
        """Commit ``staged``, overwriting ``partitions_to_replace``, or the whole table for None.

        Return False without committing if the directories to replace no longer match ``expected``.
        """
        while True:
            base = self.latest() or Version(0, staged.schema, staged.partition_by)
            if partitions_to_replace is not None:
                _require_same_layout(base, staged)
            replaced = set(base.folders_of(partitions_to_replace))
            if expected is not None and replaced != set(expected):
                return False
            folders = [
                folder for folder in base.folders if folder not in replaced
            ] + staged.folders
            is_full_overwrite = partitions_to_replace is None and expected is None
            watermarks = {**({} if is_full_overwrite else base.marks), **(marks or {})}
            if self._publish(
                Version(
                    base.number + 1,
                    staged.schema,
                    staged.partition_by,
                    folders,
                    watermarks,
                )
            ):
                return True

    def _publish(self, version: Version) -> bool:
        manifest_json = json.dumps(
            {**vars(version), "schema": version.schema.jsonValue()}
        )
        published = files.write_text_if_absent(
            self.spark, self._version_path(version.number), manifest_json
        )
        if published:
            self._newest = version
            if self._on_publish:
                self._on_publish(self)
        return published


def _require_within_partitions(
    staged: Version, partitions: Collection[object] | None
) -> Version:
    """Return ``staged``, raising ``PartitionError`` if it has rows outside ``partitions``."""
    if staged.folders_of(partitions) != staged.folders:
        raise PartitionError(f"some rows lie outside the partitions {list(partitions)}")
    return staged


def _require_same_layout(current: Version, staged: Version) -> None:
    if current.partition_by != staged.partition_by:
        raise PartitionError(
            f"the table is partitioned by {current.partition_by}, not by {staged.partition_by}"
        )
    if current.schema.simpleString() != staged.schema.simpleString():
        raise SchemaMismatchError(
            "the table's schema was replaced while these rows were being written"
        )
