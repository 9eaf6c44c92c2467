"""Source specifications and the interface that loads use to read them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame

from pitlake.errors import SpecError


class Format(Enum):
    """The file format of a source."""

    CSV = "CSV with a header"
    JSON_LINES = "one JSON object per line"
    JSON_DOCUMENT = "one JSON object, or one array of objects, per file"

    @property
    def extension(self) -> str:
        """The default file extension for this format."""
        return "csv" if self is Format.CSV else "json"


@dataclass(frozen=True)
class Source:
    """The specification of a source dataset.

    ``fields`` maps each declared field to its SQL type. ``folders`` lists the metadata columns encoded in a
    delivery's directory layout: ``batch_id``, and ``file_name`` for a source that tracks its files. Deduplication
    on ``key`` keeps the row from the latest batch, breaking ties by the ``tie_break`` columns and then the
    remaining fields in declared order, all descending.

    In an archive the source is the table ``archive_table``, by default ``raw_<name>``. If that table has no
    batch column, ``batch_from`` is the SQL expression that derives a row's batch ID.
    """

    name: str
    format: Format
    fields: Mapping[str, str]
    key: Sequence[str]
    folders: Sequence[str] = ()
    tie_break: Sequence[str] = ()
    archive_table: str | None = None
    batch_from: str | None = None

    def __post_init__(self) -> None:
        if not self.key:
            raise SpecError(f"{self.name}: a source needs a business key")
        self.require_fields([*self.key, *self.tie_break])
        if tuple(self.folders) not in ((), ("batch_id",), ("batch_id", "file_name")):
            raise SpecError(
                f"{self.name}: folders can be batch_id, or batch_id and file_name"
            )

    def require_fields(self, names: Iterable[str]) -> None:
        """Raise ``SpecError`` if any name is not a declared field."""
        unknown_fields = [name for name in names if name not in self.fields]
        if unknown_fields:
            raise SpecError(
                f"{self.name}: unknown columns: {', '.join(unknown_fields)}"
            )

    @property
    def tracks_files(self) -> bool:
        """Whether each row includes the name of its source file."""
        return "file_name" in self.folders

    @property
    def bookkeeping(self) -> list[str]:
        """The string metadata columns that identify a row's batch and, if tracked, its source file."""
        return ["batch_id", "file_name"] if self.tracks_files else ["batch_id"]

    @property
    def columns(self) -> dict[str, str]:
        """The fields and metadata columns of a raw row, mapped to their SQL types."""
        return {**self.fields, **dict.fromkeys(self.bookkeeping, "string")}

    @property
    def precedence(self) -> list[str]:
        """The columns to sort by, descending, to select the current row for each key."""
        sort_columns = dict.fromkeys(["batch_id", *self.tie_break, *self.columns])
        return [name for name in sort_columns if name not in self.key]

    def deciding(self, required_fields: Collection[str]) -> Source:
        """Return this source pruned to the columns needed to resolve the current values of ``required_fields``."""
        tie_break = self.precedence[1:]
        while tie_break and tie_break[-1] not in required_fields:
            tie_break.pop()
        fields = {
            name: data_type
            for name, data_type in self.fields.items()
            if name in (*self.key, *tie_break)
        }
        return replace(
            self, fields=fields, tie_break=tie_break, folders=self.folders[:1]
        )


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


class Feed(Protocol):
    """The interface for reading batches of source data."""

    def read(
        self,
        source: Source,
        batch_ids: Sequence[str] | None = None,
        run_at: datetime | None = None,
    ) -> DataFrame:
        """Return the source's raw and lineage columns for the given batches (default: all)."""

    def delivered(self, source: Source, batch_ids: Sequence[str]) -> list[str]:
        """Return the subset of ``batch_ids`` that the source delivered, including empty batches."""
