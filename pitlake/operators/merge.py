"""Conditional upsert: insert new keys, update existing ones unless the incoming row is older, and never delete.

Stored rows are only ever filtered by the incoming keys. As long as Spark can broadcast those keys, unchanged rows are
not shuffled, so the shuffle scales with the batch rather than the table. Otherwise they are shuffled once. A large
merge first compares key hashes and joins only the rows whose key may be on both sides. If those rows are wide, it
joins their key and version columns first, so that reloading a batch does not shuffle it in full.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, struct

from pitlake.operators.columns import nested_paths, quoted
from pitlake.operators.prefilter import KeyBloomFilter
from pitlake.storage.schema import align_to_schema
from pitlake.storage.scratch import intermediates, save_with_metrics
from pitlake.storage.sizing import is_large, sized_for
from pitlake.storage.table import Table


@dataclass
class MergeMetrics:
    """Counts of incoming rows by merge action."""

    inserted: int = 0
    updated: int = 0
    skipped_older: int = 0


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
    incoming_keys: DataFrame | None = None,
    post_process: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge ``incoming``, whose keys must be unique and non-null, into ``stored`` and return the result.

    A stored row is overwritten with all incoming values, including nulls, unless its ``version_cols`` compare greater.
    Columns in ``keep`` are set on insert and never updated.

    ``incoming_keys`` is an optional, cheaper source of the incoming key and version columns. It may also contain older
    versions of those keys. ``post_process`` is applied to the incoming rows once their ``_action`` is assigned.
    """
    same_key, not_older = _build_merge_conditions(incoming, key_cols, version_cols)
    stored = stored.alias("stored")
    incoming_keys = (incoming if incoming_keys is None else incoming_keys).alias(
        "incoming"
    )

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        if name in keep:
            return f"if(_is_stored, stored.{column}, incoming.{column}) AS {column}"
        return f"incoming.{column}"

    unchanged = stored.join(incoming_keys, expr(f"{same_key} AND {not_older}"), "anti")
    matched = (
        stored.join(incoming_keys, expr(same_key), "semi")
        .selectExpr("*", "true AS _is_stored")
        .alias("stored")
    )
    joined = incoming.alias("incoming").join(matched, expr(same_key), "left")
    classified = post_process(
        joined.selectExpr(
            *map(build_merge_expr, stored.columns), f"{_action(not_older)} AS _action"
        )
    )
    return unchanged.union(
        classified.filter("_action != 'skipped_older'").drop("_action")
    )


def _build_merge_conditions(
    incoming: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> tuple[str, str]:
    """Build the SQL predicates for matching ``incoming`` to ``stored`` by key and for allowing the update."""
    paths = nested_paths(incoming.schema, version_cols)
    incoming_version, stored_version = (
        ", ".join(f"{side}.{path}" for path in paths) for side in ("incoming", "stored")
    )
    not_older = (
        f"struct({incoming_version}) >= struct({stored_version})"
        if version_cols
        else "true"
    )
    same_key = " AND ".join(
        f"incoming.{name} = stored.{name}" for name in map(quoted, key_cols)
    )
    return same_key, not_older


def _action(not_older: str) -> str:
    return f"CASE WHEN _is_stored IS NULL THEN 'inserted' WHEN {not_older} THEN 'updated' ELSE 'skipped_older' END"


def _upsert_with_single_join(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``upsert`` result with ``_action``, shuffling each side once. Suits inputs that share most keys."""
    same_key, not_older = _build_merge_conditions(incoming, key_cols, version_cols)
    flagged = incoming.withColumn("_is_incoming", lit(True)).alias("incoming")
    joined = flagged.join(
        stored.withColumn("_is_stored", lit(True)).alias("stored"),
        expr(same_key),
        "full",
    )

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        write_actions = "'inserted'" if name in keep else "'inserted', 'updated'"
        return f"if(_action IN ({write_actions}), incoming.{column}, stored.{column}) AS {column}"

    classified = joined.withColumn(
        "_action", expr(f"if(_is_incoming, {_action(not_older)}, 'untouched')")
    )
    return classified.selectExpr(*map(build_merge_expr, stored.columns), "_action")


def _split_plain_updates(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    keep: Sequence[str],
    save: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the output rows for plain updates, and the stored and incoming rows that still need a join.

    An update is plain if it replaces exactly one stored row that has the most common ``keep`` values, so it needs no
    data from that row. An exact join on the key and version columns finds all other keys, so any key absent from
    their Bloom filter is guaranteed to be a plain update.
    """
    same_key, not_older = _build_merge_conditions(incoming, key_cols, version_cols)
    keep_struct = struct(lit(0), *map(quoted, keep))
    by_frequency = (
        stored.groupBy(keep_struct.alias("_usual")).count().orderBy(desc("count"))
    )
    most_common = broadcast(save(by_frequency.limit(1).select("_usual")))
    flagged = stored.crossJoin(most_common).withColumn(
        "_is_usual", keep_struct == col("_usual")
    )
    flagged = flagged.withColumn(
        "_copies", count("*").over(Window.partitionBy(*map(quoted, key_cols)))
    )
    keys_to_join = (
        incoming.alias("incoming")
        .join(flagged.alias("stored"), expr(same_key), "full")
        .filter(
            f"({same_key} AND {not_older} AND _is_usual AND _copies = 1) IS NOT TRUE"
        )
        .selectExpr(
            *(
                f"coalesce(incoming.{name}, stored.{name}) AS {name}"
                for name in map(quoted, key_cols)
            )
        )
    )
    bloom = KeyBloomFilter.of(keys_to_join, key_cols).saved(save)
    (_, stored_to_join), (plain_updates, incoming_to_join) = bloom.split(
        stored, key_cols
    ), bloom.split(incoming, key_cols)
    select_exprs = (
        f"_usual.{quoted(name)}" if name in keep else quoted(name)
        for name in stored.columns
    )
    return (
        plain_updates.crossJoin(most_common).selectExpr(*select_exprs),
        stored_to_join,
        incoming_to_join,
    )


def partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect the distinct values of a partition column. The result scales with partition count, not row count."""
    return [row[0] for row in df.select(quoted(partition_col)).distinct().collect()]


def upsert_into_table(
    table: Table,
    incoming: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
    incoming_keys: DataFrame | None = None,
    tally: MergeMetrics | None = None,
    partitions: Collection[object] | None = None,
) -> None:
    """Upsert into a stored table. The first run skips the join and creates the table atomically with its rows.

    If the table is partitioned by a key column, only the affected ``partitions`` are read and rewritten; passing them
    in saves a Spark job. If given, ``tally`` is populated with metrics from the same join that performs the merge.
    """
    if table.create_from(incoming):
        if tally:
            tally.inserted = table.read(state=table.version(1)).count()
        return
    incoming = align_to_schema(incoming, table.version().schema)
    if table.partition_by not in key_cols:
        partitions = None
    elif partitions is None:
        partitions = partition_values(
            incoming if incoming_keys is None else incoming_keys, table.partition_by
        )
    if partitions is not None and not partitions:
        return
    with intermediates(table.spark) as save:

        def post_process(classified: DataFrame) -> DataFrame:
            if tally:
                metric_exprs = (
                    f"count_if(_action = '{action}')" for action in vars(tally)
                )
                classified, counts = save_with_metrics(
                    classified, *metric_exprs, save=save
                )
                tally.inserted, tally.updated, tally.skipped_older = counts
            return table.gathered(classified)

        def merge_incoming(stored: DataFrame) -> DataFrame:
            if not (is_large(stored) or is_large(incoming)):
                return upsert(
                    stored,
                    incoming,
                    key_cols,
                    version_cols,
                    keep,
                    incoming_keys,
                    post_process,
                )
            with sized_for(stored.union(incoming)):
                batch = incoming if incoming_keys is None else save(incoming)
                bloom = KeyBloomFilter.of(
                    stored.union(batch), key_cols, min_rows=2
                ).saved(save)
                (unchanged, stored_to_join), (inserts, incoming_to_join) = bloom.split(
                    stored, key_cols
                ), bloom.split(batch, key_cols)
                fast_path_rows = inserts.withColumn("_action", lit("inserted"))
                if 2 * len({*key_cols, *version_cols, *keep}) <= len(stored.columns):
                    updates, stored_to_join, incoming_to_join = _split_plain_updates(
                        stored_to_join,
                        incoming_to_join,
                        key_cols,
                        version_cols,
                        keep,
                        save,
                    )
                    fast_path_rows = fast_path_rows.union(
                        updates.withColumn("_action", lit("updated"))
                    )
            joined = _upsert_with_single_join(
                stored_to_join, incoming_to_join, key_cols, version_cols, keep
            )
            return unchanged.union(
                post_process(joined.union(fast_path_rows)).drop("_action")
            )

        table.rewrite(merge_incoming, partitions)
