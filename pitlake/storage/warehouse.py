"""A medallion warehouse (bronze, silver, gold) with SQL access to its tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pitlake.sources.literal import literal_table
from pitlake.storage import files, views
from pitlake.storage.scratch import scratch_folder
from pitlake.storage.table import Table

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Warehouse:
    """A directory and an optional catalog schema for each layer. Layers may be on different file systems."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    schemas: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Warehouse:
        """Return a warehouse whose layers are subdirectories of ``root``."""
        return cls(spark, *(f"{root}/{layer}" for layer in LAYERS))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the lifetime of the application."""
        return cls.at(spark, scratch_folder(spark, "warehouse"))

    def in_catalog(
        self, bronze: str = "bronze", silver: str = "silver", gold: str = "gold"
    ) -> Warehouse:
        """Return this warehouse with its tables registered in the Spark catalog as ``<schema>.<table>``.

        Missing schemas are created and existing tables are registered immediately; later writes refresh the views.
        """
        warehouse = replace(self, schemas=dict(zip(LAYERS, (bronze, silver, gold))))
        for layer, schema in warehouse.schemas.items():
            views.create_schema(self.spark, schema, f"{self._folder(layer)}/_catalog")
        for layer, name in self.names():
            views.publish_view(warehouse.schemas[layer], name, self.table(layer, name))
        return warehouse

    def create_layers(self) -> None:
        """Create any missing layer directories."""
        for layer in LAYERS:
            files.make_folder(self.spark, self._folder(layer))

    def table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        *,
        presorted: bool = False,
    ) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        path = f"{self._folder(layer)}/{name}"
        on_publish = (
            partial(views.publish_view, self.schemas[layer], name)
            if self.schemas
            else None
        )
        return Table(
            self.spark, path, partition_by, presorted=presorted, on_publish=on_publish
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(layer, name).read()

    def names(self) -> list[tuple[str, str]]:
        """List the layer and name of every existing table."""
        return [
            (layer, name)
            for layer in LAYERS
            for name in files.list_names(self.spark, self._folder(layer))
            if self.table(layer, name).exists()
        ]

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query that references tables as ``<layer>_<table>`` and named parameters as ``:name``.

        Only referenced tables are opened, and they are exposed as CTEs scoped to this query.
        """
        table_refs = sorted(
            set(re.findall(rf"\b({'|'.join(LAYERS)})_(\w+)", query.lower()))
        )
        tables = {
            f"{layer}_{name}": self.table(layer, name) for layer, name in table_refs
        }
        table_dfs = {
            name: table.read() for name, table in tables.items() if table.exists()
        }
        if table_dfs:
            body = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
            query = (
                "WITH "
                + ", ".join(
                    f"`{name}` AS (SELECT * FROM {{{name}}})" for name in table_dfs
                )
                + f" ({body}\n)"
            )
        return self.spark.sql(query, args=parameters or None, **table_dfs)

    def row_counts(self) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` for the latest version of every table."""
        names = self.names()
        zero_counts_df = literal_table(
            self.spark,
            [(layer, name, 0) for layer, name in names],
            "layer string, table_name string, rows int",
        )
        tagged_dfs = [
            self.read(layer, name).select(lit(layer), lit(name), lit(1))
            for layer, name in names
        ]
        union_df = reduce(DataFrame.union, tagged_dfs, zero_counts_df)
        return union_df.groupBy("layer", "table_name").agg(
            F.sum("rows").alias("row_count")
        )

    def _folder(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; the layers are {', '.join(LAYERS)}"
            )
        return getattr(self, layer)
