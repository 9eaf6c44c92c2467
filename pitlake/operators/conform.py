"""Spec-driven bronze-to-silver transformations: validate keys, deduplicate, rename and normalise."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pitlake.errors import SpecError
from pitlake.functions.text import title_case
from pitlake.operators.columns import quoted, rename_columns, drop_null_keys
from pitlake.operators.dedup import deduplicate_by_precedence
from pitlake.operators.lineage import LINEAGE
from pitlake.operators.prefilter import apply_to_duplicate_candidates
from pitlake.sources.spec import Source


class DedupStrategy(Enum):
    """How duplicate rows are identified."""

    KEY = "one row per business key"
    ROW = "one of each set of equal rows"


class LoadMode(Enum):
    """How conformed rows are written to their silver table."""

    REPLACE = "replace the rows, which must fit the stored schema"
    REPLACE_SCHEMA = "replace the rows and the schema"
    MERGE = "upsert by business key, never over a newer batch"


@dataclass(frozen=True)
class TableSpec:
    """Specification for building a silver table from a source. Columns are referenced by their source names.

    ``convert`` maps a column to the function that transforms it. ``partition_by`` names a key column; merges
    then rewrite only the partitions that a batch touches.
    """

    source: Source
    drop: Sequence[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    title_case: Sequence[str] = ()
    convert: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    require_key: bool = True
    dedup: DedupStrategy = DedupStrategy.KEY
    load: LoadMode = LoadMode.MERGE
    partition_by: str | None = None

    def __post_init__(self) -> None:
        self.source.require_fields(
            [*self.drop, *self.rename, *self.title_case, *self.convert]
        )
        if set(self.drop) & {*self.rename, *self.title_case, *self.convert}:
            raise SpecError(
                f"{self.name}: a dropped column cannot also be renamed or changed"
            )
        if set(self.source.key) & self.altered:
            raise SpecError(f"{self.name}: a key column can only be renamed")
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise SpecError(f"{self.name}: renaming gives two columns the same name")
        partitionable = [
            name
            for name in self.source.key
            if self.source.fields[name] in ("int", "bigint", "date")
        ]
        if self.partition_by not in (None, *partitionable):
            raise SpecError(
                f"{self.name}: {self.partition_by} is not an integer or date column of the key"
            )
        if self.load is LoadMode.MERGE and not self.has_unique_keys:
            raise SpecError(f"{self.name}: a merge needs one row per complete key")

    @property
    def name(self) -> str:
        """The name of the source and of its bronze and silver tables."""
        return self.source.name

    @property
    def key(self) -> list[str]:
        """The silver column names of the business key."""
        return [self.silver_name(name) for name in self.source.key]

    @property
    def has_unique_keys(self) -> bool:
        """Whether the silver table's keys are guaranteed to be unique and non-null."""
        return self.require_key and self.dedup is DedupStrategy.KEY

    @property
    def sort_key(self) -> list[str]:
        """The source key with a high-cardinality column first, as Spark compares the first sort column much faster."""
        key_cols = self.source.key
        leading_col = next(
            (name for name in key_cols if name != self.partition_by), key_cols[0]
        )
        return [leading_col, *(name for name in key_cols if name != leading_col)]

    @property
    def precedence(self) -> list[str]:
        """The source's precedence without trailing dropped columns, which cannot affect a silver row."""
        order_cols = self.source.precedence
        while order_cols[-1] in self.drop:
            order_cols.pop()
        return order_cols

    @property
    def columns(self) -> list[str]:
        """The silver table's business columns."""
        return [
            self.silver_name(name)
            for name in self.source.fields
            if name not in self.drop
        ]

    @property
    def altered(self) -> set[str]:
        """The source columns that are dropped or transformed."""
        return {*self.drop, *self.title_case, *self.convert}

    def silver_name(self, name: str) -> str:
        """Return the silver name of a source column."""
        return self.rename.get(name, name)

    def keyed(self) -> TableSpec:
        """Return a copy of this spec that enforces unique, non-null keys, so that batches can be merged."""
        return replace(
            self, require_key=True, dedup=DedupStrategy.KEY, load=LoadMode.MERGE
        )

    def narrowed(self, *columns: str) -> TableSpec:
        """Return a keyed spec pruned to the key and the given silver ``columns``, reading as few columns as possible.

        Rows that tie on every selected column produce the same output, so the source columns that come later
        in the precedence are neither read nor shuffled.
        """
        unknown_cols = set(columns) - set(self.columns)
        if unknown_cols:
            raise SpecError(
                f"{self.name}: unknown columns: {', '.join(sorted(unknown_cols))}"
            )
        selected = {
            name for name in self.source.fields if self.silver_name(name) in columns
        } | set(self.source.key)
        source = self.source.deciding(selected)
        return TableSpec(
            source,
            drop=[name for name in source.fields if name not in selected],
            rename={old: new for old, new in self.rename.items() if old in selected},
            title_case=[name for name in self.title_case if name in selected],
            convert={
                name: convert
                for name, convert in self.convert.items()
                if name in selected
            },
            partition_by=self.partition_by,
        )


def validate_and_deduplicate(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate keys and deduplicate bronze rows based on their raw values."""
    source = spec.source
    df = drop_null_keys(bronze, source.key) if spec.require_key else bronze
    lineage_cols = [name for name in LINEAGE if name in df.columns]
    if spec.dedup is DedupStrategy.KEY:
        return deduplicate_by_precedence(
            df, spec.sort_key, [*spec.precedence, *lineage_cols]
        )
    if not lineage_cols:
        # Exact duplicates share both key and delivery, so a key resent in another delivery need not be compared.
        delivery_key = [
            *spec.sort_key,
            *(name for name in source.bookkeeping if name in df.columns),
        ]
        return apply_to_duplicate_candidates(
            df.drop(*spec.drop), delivery_key, lambda candidates: candidates.distinct()
        )
    # A large input file is stored in several parts, so lineage columns must be excluded from the comparison.
    dedup_cols = [
        *spec.sort_key,
        *(name for name in source.columns if name not in (*source.key, *spec.drop)),
    ]
    return deduplicate_by_precedence(df.drop(*spec.drop), dedup_cols, lineage_cols)


def standardize(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop, convert, title-case and rename columns. All rows and any other columns are preserved."""
    col_exprs = {
        name: convert(col(quoted(name))) for name, convert in spec.convert.items()
    }
    col_exprs |= {
        name: title_case(col_exprs.get(name, quoted(name))) for name in spec.title_case
    }
    return rename_columns(df.drop(*spec.drop).withColumns(col_exprs), spec.rename)


def conform(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Transform bronze rows into silver rows, preserving the batch and lineage columns."""
    input_cols = [
        name
        for name in (*spec.source.columns, *LINEAGE)
        if name not in LINEAGE or name in bronze.columns
    ]
    return standardize(
        validate_and_deduplicate(bronze.selectExpr(*map(quoted, input_cols)), spec),
        spec,
    )


def current_rows(bronze: DataFrame, spec: TableSpec, *columns: str) -> DataFrame:
    """Return the key and the given silver ``columns`` of the latest row for each non-null key."""
    pruned_spec = spec.narrowed(*columns)
    return conform(bronze, pruned_spec).selectExpr(
        *map(quoted, [*pruned_spec.key, *columns])
    )
