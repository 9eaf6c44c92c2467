"""Validate landed files before loading so that one bad file or line does not fail the whole load.

The functions take landed files as rows with ``file_path``, ``batch_id`` and the full text in ``content``; see
``pitlake.sources.inventory.read_landed_files``. Each file is validated by the task that reads it, so file contents
are never shuffled. ``screen_files`` also accepts a large file split into several rows at line boundaries.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    substring_index,
    transform,
    when,
)

from pitlake.errors import PitlakeError
from pitlake.functions import records
from pitlake.functions.text import split_non_blank_lines, is_filled, split_lines
from pitlake.functions.values import parse_value
from pitlake.operators.joins import enrich
from pitlake.operators.lineage import filter_batches, resolve_run_timestamp
from pitlake.operators.merge import partition_values
from pitlake.racing import CIRCUITS, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.sources.spec import Format, Source
from pitlake.storage.scratch import materialize, save_with_metrics
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScreeningResult:
    """The ``accepted`` files and their typed ``records``, and the ``refused`` files, each with a ``reason``."""

    records: DataFrame
    accepted: DataFrame
    refused: DataFrame


def screen_files(landed_df: DataFrame, source: Source) -> ScreeningResult:
    """Validate each file and accept or reject it as a whole.

    A CSV header must match the declared fields, ignoring case; values that cannot be cast become null.
    In a JSON file, every record must be a single well-formed object that matches the declared field types.
    Null content indicates a file that is not UTF-8 text.
    """
    parser = _PARSERS[source.format](source.fields)
    parsed_df = landed_df.select(
        "file_path",
        "batch_id",
        isnull("content").alias("binary"),
        parser.parse.alias("parsed"),
    )
    reason = when(col("binary"), "the file is not UTF-8 text").otherwise(parser.reason)
    parsed_df = parsed_df.withColumn("reason", reason)
    # Keep one row with a null record per rejected file, so a single parse yields both records and rejections.
    outcomes_df = parsed_df.withColumn(
        "record", explode_outer(when(isnull("reason"), parser.records))
    )
    outcomes_df = outcomes_df.select(
        "file_path",
        "batch_id",
        "reason",
        isnotnull("record").alias("found"),
        *parser.values,
    )
    outcomes_df, (rejected_count,) = save_with_metrics(outcomes_df, "count(reason)")
    rejected_df = (
        outcomes_df.filter("reason IS NOT NULL")
        .groupBy("file_path", "batch_id")
        .agg(F.min("reason").alias("reason"))
    )
    if rejected_count:
        rejected_df = materialize(rejected_df)
        outcomes_df = enrich(
            outcomes_df, rejected_df.select("file_path"), "file_path", "anti"
        )
    accepted_df = outcomes_df.select("file_path", "batch_id").distinct()
    return ScreeningResult(
        outcomes_df.filter("found").drop("reason", "found"), accepted_df, rejected_df
    )


class _FormatParser(NamedTuple):
    """Expressions that parse ``content``, validate ``parsed``, extract its records and cast each ``record``."""

    parse: Column
    reason: Column
    records: Column
    values: list[Column]


def _csv_parser(fields: Mapping[str, str]) -> _FormatParser:
    lines = col("parsed")
    header = transform(get(lines, 0), lambda name: lower(name))
    expected_header = array(*(lit(name.lower()) for name in fields))
    return _FormatParser(
        parse=transform(split_non_blank_lines("content"), records.csv_fields),
        reason=when(size(lines) == 0, "no header").when(
            header != expected_header, "the header is not the declared one"
        ),
        records=F.slice(lines, 2, size(lines)),
        values=[
            parse_value(get("record", index), data_type).alias(name)
            for index, (name, data_type) in enumerate(fields.items())
        ],
    )


def _json_lines_parser(fields: Mapping[str, str]) -> _FormatParser:
    all_lines_valid = forall(
        "parsed", lambda line: records.record_matches_schema(line, fields)
    )
    return _FormatParser(
        parse=transform(
            split_non_blank_lines("content"),
            lambda line: records.parse_record(line, fields),
        ),
        reason=when(~all_lines_valid, "a line is malformed or mistyped"),
        records=col("parsed"),
        values=records.record_values(col("record"), fields),
    )


def _json_document_parser(fields: Mapping[str, str]) -> _FormatParser:
    return _FormatParser(
        parse=records.parse_document(col("content"), fields),
        reason=when(
            ~records.document_matches_schema(col("parsed"), fields),
            "the document is malformed or mistyped",
        ),
        records=col("parsed.records"),
        values=records.record_values(col("record"), fields),
    )


_PARSERS = {
    Format.CSV: _csv_parser,
    Format.JSON_LINES: _json_lines_parser,
    Format.JSON_DOCUMENT: _json_document_parser,
}


def report_rejected_files(
    rejected_df: DataFrame,
    warehouse: Warehouse,
    source: Source,
    batch_ids: Sequence[str] | None = None,
) -> Table:
    """Write the rejected files for the given batches (default: all) to a bronze table, and warn if there are any."""
    table = _screened_table(warehouse, f"{source.name}_refused_files")
    if batch_ids is None:
        table.overwrite(rejected_df)
    else:
        table.replace_partitions(rejected_df, batch_ids)
    rejected_count = table.read(partitions=batch_ids).count()
    if rejected_count:
        logger.warning(
            "%d %s files refused; see %s", rejected_count, source.name, table.path
        )
    return table


@dataclass(frozen=True)
class ScreenedFeed:
    """A feed of the ``landed`` files that pass validation. Rejected files are reported in the ``warehouse``."""

    landed: DataFrame
    warehouse: Warehouse
    _screened: dict[tuple, ScreeningResult] = field(default_factory=dict)

    def read(
        self,
        source: Source,
        batch_ids: Sequence[str] | None = None,
        run_at: datetime | None = None,
    ) -> DataFrame:
        """Return the accepted records for the given batches (default: all), with lineage columns."""
        if batch_ids is None:
            result = self._screen(source, None)
            if result.accepted.isEmpty() and not result.refused.isEmpty():
                raise PitlakeError(f"every file of {source.name} was refused")
        else:
            result = self._screened.pop(
                (source.name, *batch_ids), None
            ) or self._screen(source, batch_ids)
        records_df = result.records.withColumn(
            "file_name", substring_index("file_path", "/", -1)
        )
        return records_df.select(*source.columns, *_lineage_columns(run_at))

    def delivered(self, source: Source, batch_ids: Sequence[str]) -> list[str]:
        """Return the given batches that have an accepted file. A fully rejected batch must not clear existing data."""
        result = self._screen(source, batch_ids)
        delivered_batch_ids = partition_values(result.accepted, "batch_id")
        self._screened[(source.name, *delivered_batch_ids)] = result
        return delivered_batch_ids

    def _screen(
        self, source: Source, batch_ids: Sequence[str] | None
    ) -> ScreeningResult:
        source_files_df = self.landed.filter(col("dataset") == source.name)
        result = screen_files(
            (
                source_files_df
                if batch_ids is None
                else filter_batches(source_files_df, batch_ids)
            ),
            source,
        )
        report_rejected_files(result.refused, self.warehouse, source, batch_ids)
        return result


def classify_lines(landed_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one row per non-blank line of JSON-lines files, with its ``line_number`` and ``outcome``.

    A ``loaded`` line has its typed fields. Lines that are ``malformed`` (not exactly one JSON object) or
    ``mistyped`` have their original text in ``raw_line`` instead.
    """
    line, parsed = col("line"), col("parsed")
    lines = landed_df.select(
        "file_path",
        "batch_id",
        posexplode(split_lines("content")).alias("index", "line"),
    )
    outcome = (
        when(records.record_matches_schema(parsed, fields), "loaded")
        .when(records.is_json_object(line), "mistyped")
        .otherwise("malformed")
    )
    is_valid = col("outcome") == "loaded"
    return (
        lines.filter(is_filled(line))
        .withColumn("parsed", records.parse_record(line, fields))
        .withColumn("outcome", outcome)
        .select(
            "file_path",
            "batch_id",
            expr("index + 1L AS line_number"),
            "outcome",
            when(~is_valid, line).alias("raw_line"),
            *records.record_values(when(is_valid, parsed), fields),
        )
    )


def _lineage_columns(run_at: datetime | None) -> list[Column]:
    return [
        lit(resolve_run_timestamp(run_at)).alias("ingestion_timestamp"),
        col("file_path").alias("source_file"),
    ]


def _store_lines(
    lines: DataFrame, columns: list[str], table: Table, run_at: datetime | None
) -> None:
    table.overwrite(
        lines.select(*columns, "batch_id", *_lineage_columns(run_at), "line_number")
    )


def _screened_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table("bronze", name, "batch_id", presorted=True)


def load_valid_files(
    landed_df: DataFrame,
    warehouse: Warehouse,
    source: Source,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load JSON-lines files with no invalid records into ``<source>_landed``, and return statistics for every file."""
    lines = materialize(classify_lines(landed_df, source.fields).drop("raw_line"))
    # Add a placeholder row per file so that empty files also appear in the report.
    file_stats_df = (
        lines.unionByName(landed_df.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            expr("count(line_number) AS records"),
            expr("count_if(outcome != 'loaded') AS bad_records"),
            expr(
                "min(line_number) FILTER (WHERE outcome != 'loaded') AS first_bad_line"
            ),
        )
    )
    file_stats_df = materialize(
        file_stats_df.withColumn("accepted", col("bad_records") == 0)
    )
    table = _screened_table(warehouse, f"{source.name}_landed")
    accepted_lines_df = lines.join(
        file_stats_df.filter("NOT accepted"), "file_path", "left_anti"
    )
    _store_lines(accepted_lines_df, list(source.fields), table, run_at)
    loaded_counts_df = (
        table.read()
        .groupBy(expr("source_file AS file_path"))
        .agg(count("*").alias("loaded_rows"))
    )
    return file_stats_df.join(loaded_counts_df, "file_path", "left").fillna(
        {"loaded_rows": 0}
    )


def load_valid_lines(
    landed_df: DataFrame,
    warehouse: Warehouse,
    source: Source,
    run_at: datetime | None = None,
) -> tuple[Table, Table]:
    """Load valid JSON lines into ``<source>_landed`` and quarantine the rest in ``<source>_bad_lines``."""
    lines = materialize(classify_lines(landed_df, source.fields))
    run_at = resolve_run_timestamp(run_at)
    loaded_table, quarantine_table = (
        _screened_table(warehouse, f"{source.name}_{suffix}")
        for suffix in ("landed", "bad_lines")
    )
    with JobPool(warehouse.spark) as pool:
        pool.submit(
            _store_lines,
            lines.filter("outcome = 'loaded'"),
            list(source.fields),
            loaded_table,
            run_at,
        )
        pool.submit(
            _store_lines,
            lines.filter("outcome != 'loaded'"),
            ["outcome", "raw_line"],
            quarantine_table,
            run_at,
        )
    return loaded_table, quarantine_table


def _read_accepted_records(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    result = screen_files(Archive(spark, data_dir).landed_files(source), source)
    report_rejected_files(result.refused, Warehouse.temporary(spark), source)
    return result.records


def csv_scan_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed circuits files whose header matches the declared schema."""
    return _read_accepted_records(spark, data_dir, CIRCUITS.source)


def json_scan_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed constructors files in which every line matches the declared schema."""
    return _read_accepted_records(spark, data_dir, CONSTRUCTORS.source).drop("batch_id")


def json_scan_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed drivers files in which every line matches the schema, and flatten the ``name`` struct."""
    return _read_accepted_records(spark, data_dir, DRIVERS.source).selectExpr(
        "file_path",
        "driverId AS driver_id",
        "name.givenName AS given_name",
        "name.familyName AS family_name",
        "dateOfBirth AS date_of_birth",
        "nationality",
    )


def json_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed sprint files that contain a single JSON document matching the declared schema."""
    return _read_accepted_records(spark, data_dir, SPRINTS.source).drop("batch_id")


def strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed results files with no invalid records, and return validation and load counts per file."""
    landed_df = Archive(spark, data_dir).landed_files(RESULTS.source)
    return load_valid_files(landed_df, Warehouse.temporary(spark), RESULTS.source)


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the landed results files, quarantine the rest, and return each line's outcome."""
    landed_df = Archive(spark, data_dir).landed_files(RESULTS.source)
    loaded_table, quarantine_table = load_valid_lines(
        landed_df, Warehouse.temporary(spark), RESULTS.source
    )
    loaded_df = loaded_table.read().selectExpr(
        "*", "'loaded' AS outcome", "driverId AS driver_id"
    )
    return loaded_df.unionByName(
        quarantine_table.read(), allowMissingColumns=True
    ).selectExpr(
        "source_file AS file_path",
        "line_number",
        "outcome",
        "season",
        "round",
        "driver_id",
        "points",
        "raw_line",
    )
