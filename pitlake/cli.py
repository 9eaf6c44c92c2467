"""Command-line interface, with one subcommand for each job run by an operator or scheduler."""

from __future__ import annotations

import inspect
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pitlake.catalog import discover_queries
from pitlake.errors import PitlakeError
from pitlake.plans.bronze import bronze_table
from pitlake.plans.catch_up import catch_up
from pitlake.plans.gold import refresh_gold
from pitlake.plans.history import rollback_batch
from pitlake.plans.incremental import backfill, run_batches
from pitlake.plans.inferred import load_inferred_csv
from pitlake.plans.refresh import refresh_all_layers
from pitlake.racing import KEYED_TABLES, SOURCES, TABLES
from pitlake.session import build_session
from pitlake.sources.archive import Archive
from pitlake.sources.delivery import deliver_archive
from pitlake.sources.inventory import list_files, read_landed_files
from pitlake.sources.landing import Landing
from pitlake.sources.screening import ScreenedFeed
from pitlake.sources.spec import Feed
from pitlake.storage.scratch import materialize
from pitlake.storage.warehouse import LAYERS, Warehouse
from pitlake.streaming import sinks

_KEYED_SPECS_BY_NAME = {spec.name: spec for spec in KEYED_TABLES}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark,
        *(
            getattr(options, layer) or f"{options.warehouse}/{layer}"
            for layer in LAYERS
        ),
    )
    return warehouse.in_catalog(*options.schemas) if options.schemas else warehouse


def _create_feed(spark: SparkSession, options: Namespace) -> Feed:
    if options.screen:
        landed_files = read_landed_files(
            spark, options.screen, getattr(options, "batch_ids", None), SOURCES
        )
        return ScreenedFeed(materialize(landed_files), _warehouse(spark, options))
    return (
        Landing(spark, options.landing)
        if options.landing
        else Archive(spark, options.archive)
    )


def _read_regions(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return spark.read.parquet(options.regions) if options.regions else None


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a full refresh of all tables from the source data."""
    warehouse = _warehouse(spark, options)
    specs = KEYED_TABLES if options.keyed else TABLES
    refresh_all_layers(
        _create_feed(spark, options), warehouse, specs, _read_regions(spark, options)
    )
    return warehouse.row_counts()


def _run_batch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Process batches from all sources through bronze, silver and gold. Also resumes an interrupted run."""
    warehouse = _warehouse(spark, options)
    run_batches(
        _create_feed(spark, options),
        warehouse,
        options.batch_ids,
        regions=_read_regions(spark, options),
    )
    return warehouse.row_counts()


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill multiple batches of one source at once."""
    warehouse = _warehouse(spark, options)
    backfill(
        _create_feed(spark, options),
        warehouse,
        _KEYED_SPECS_BY_NAME[options.source],
        options.batch_ids,
    )
    refresh_gold(warehouse, _read_regions(spark, options))
    return warehouse.row_counts()


def _catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    """Process landed batches that are new or have new files through bronze, silver and gold."""
    warehouse = _warehouse(spark, options)
    report = catch_up(Landing(spark, options.landing), warehouse)
    refresh_gold(warehouse)
    return report


def _load_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a directory of CSV files into a bronze table, inferring the schema."""
    return load_inferred_csv(
        options.folder, _warehouse(spark, options), options.table
    ).read()


def _withdraw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Roll back a bad batch of one source from all layers, and list the silver rows that came from it."""
    warehouse = _warehouse(spark, options)
    rolled_back = rollback_batch(
        warehouse, _KEYED_SPECS_BY_NAME[options.source], options.batch_id
    )
    refresh_gold(warehouse)
    return rolled_back


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Append a source's files to bronze as they land."""
    source = _KEYED_SPECS_BY_NAME[options.source].source
    table = bronze_table(_warehouse(spark, options), source)
    writer = sinks.append_sink(
        Landing(spark, options.landing).stream(source, options.files_per_increment),
        table,
    )
    writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    sinks.start(spark, writer, options.checkpoint).awaitTermination()


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL over the stored tables, which are named like gold_dim_races."""
    return _warehouse(spark, options).sql(options.statement)


def _tables(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the rows of every stored table."""
    return _warehouse(spark, options).row_counts()


def _inventory(spark: SparkSession, options: Namespace) -> DataFrame:
    """List every file under a landing root."""
    return list_files(spark, options.landing)


def _deliver(spark: SparkSession, options: Namespace) -> None:
    """Export an archive as landing files."""
    deliver_archive(Archive(spark, options.archive), SOURCES, options.landing)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query over an archive or a warehouse root."""
    return discover_queries()[options.name](spark, options.data_dir)


def _build_parser() -> ArgumentParser:
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )
    output_args.add_argument(
        "--output", help="write the whole result as Parquet to this new folder instead"
    )
    storage_args = ArgumentParser(add_help=False)
    storage_args.add_argument(
        "--warehouse", required=True, help="the folder that holds the layers"
    )
    for layer in LAYERS:
        storage_args.add_argument(
            f"--{layer}", help=f"another place for the {layer} layer"
        )
    storage_args.add_argument(
        "--schemas",
        nargs=3,
        metavar=LAYERS,
        help="also name the tables in these catalog schemas",
    )
    feed_args = ArgumentParser(add_help=False)
    input_group = feed_args.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--landing", help="read CSV and JSON files below this root"
    )
    input_group.add_argument(
        "--screen",
        help="read the batch folders below this root, skipping and reporting bad files",
    )
    input_group.add_argument("--archive", help="read the Parquet tables in this folder")
    feed_args.add_argument(
        "--regions",
        help="Parquet pairs of nationality and region to publish as the lookup",
    )
    source_args = ArgumentParser(add_help=False)
    source_args.add_argument("source", choices=_KEYED_SPECS_BY_NAME)

    parser = ArgumentParser(
        "pitlake", description="Build, maintain and query a motor-racing warehouse."
    )
    subcommands = parser.add_subparsers(dest="subcommand", required=True)

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("refresh", _refresh, feed_args, storage_args, output_args).add_argument(
        "--keyed",
        action="store_true",
        help="keep one row per complete key, so that batch runs can follow",
    )
    add_command(
        "run-batch", _run_batch, feed_args, storage_args, output_args
    ).add_argument("batch_ids", nargs="+")
    add_command(
        "backfill", _backfill, source_args, feed_args, storage_args, output_args
    ).add_argument("batch_ids", nargs="+")
    add_command("catch-up", _catch_up, storage_args, output_args).add_argument(
        "--landing", required=True
    )
    load_csv = add_command("load-csv", _load_csv, storage_args, output_args)
    load_csv.add_argument("folder")
    load_csv.add_argument("table")
    add_command(
        "withdraw", _withdraw, source_args, storage_args, output_args
    ).add_argument("batch_id")
    stream = add_command("stream", _stream, source_args, storage_args)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoint", required=True, help="where progress is saved")
    stream.add_argument(
        "--files-per-increment",
        type=int,
        help="work through a backlog in steps of this size",
    )
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else stop when drained',
    )
    add_command("sql", _sql, storage_args, output_args).add_argument("statement")
    add_command("tables", _tables, storage_args, output_args)
    add_command("inventory", _inventory, output_args).add_argument("landing")
    deliver = add_command("deliver", _deliver)
    deliver.add_argument("archive")
    deliver.add_argument("landing")
    query = add_command("query", _query, output_args)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    subcommands.add_parser("queries", help="List the ready-made queries.")
    return parser


def _extract_error_messages(error: Exception) -> list[str]:
    """Extract a Spark error's messages, which identify the offending file or column, omitting stack traces."""
    return (
        list(dict.fromkeys(re.findall(r"\[[A-Z_.]{5,}\] .*", str(error))))
        or str(error).splitlines()[:2]
    )


def _run(options: Namespace) -> None:
    if options.subcommand == "queries":
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if a Spark job failed, 2 for invalid input."""
    try:
        _run(_build_parser().parse_args(argv))
    except (PitlakeError, FileNotFoundError) as input_error:
        print(f"refused: {input_error}", file=sys.stderr)
        return 2
    except (PySparkException, Py4JJavaError) as spark_error:
        print(
            "failed:",
            *_extract_error_messages(spark_error),
            sep="\n  ",
            file=sys.stderr,
        )
        return 1
    return 0
