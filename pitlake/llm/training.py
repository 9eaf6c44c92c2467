"""Shared training utilities: bounded sampling, distributed sums and data-parallel training."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftrightunsigned, xxhash64

Batches = Iterator[pa.RecordBatch]

SHARD_ROWS = 4000
MAX_SHARDS = 16


def bounded_sample(df: DataFrame, key: Column | str, max_rows: int) -> Column:
    """Return a predicate that selects at most ``max_rows`` rows of ``df``: those with the smallest key hashes.

    The sample is independent of partitioning, includes every row of a small table, and keeps or drops rows with equal
    keys together.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return lit(True)
    key_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 1)
    # Prefilter by hash so that only about twice the sample size is sorted, however large the table.
    hash_limit = min(2**64 * max_rows // row_count, 2**63 - 1)
    candidates = (
        df.select(key_hash.alias("lot"))
        .filter(col("lot") < hash_limit)
        .orderBy("lot")
        .limit(max_rows + 1)
    )
    candidate_count, max_hash = candidates.agg(count("*"), F.max("lot")).first()
    return key_hash < (max_hash if candidate_count > max_rows else hash_limit)


def sum_over_tasks(
    df: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], shape: tuple
) -> np.ndarray:
    """Accumulate each task's batches into a zeroed array with ``add``, then sum them element-wise in a shuffle."""

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(shape)
        for batch in batches:
            add(partial_sum, batch)
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": indices, "value": partial_sum.ravel()[indices]})

    indices, values = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
        .columns
    )
    total = np.zeros(shape)
    total.ravel()[indices.to_numpy()] = values.to_numpy()
    return total


def train_in_shards(
    examples: DataFrame,
    parameters: np.ndarray,
    learn: Callable[[np.ndarray, pa.RecordBatch, int], None],
    epochs: int,
) -> np.ndarray:
    """Train on materialized ``examples`` by iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).

    In each epoch, every shard calls ``learn(parameters, batch, epoch)`` to update its own copy of the flat float32
    parameters in place, and the copies are averaged. The hash in the ``lot`` column determines an example's shard and
    sort order, so task retries are deterministic.
    """
    num_shards = min(-(-examples.count() // SHARD_ROWS), MAX_SHARDS)
    if not num_shards:
        return parameters
    sharded = examples.repartitionById(
        num_shards, pmod("lot", lit(num_shards)).cast("int")
    ).sortWithinPartitions("lot")
    sharded.persist(StorageLevel.DISK_ONLY)
    try:
        for epoch in range(epochs):
            replicas = sharded.mapInArrow(
                partial(_run_epoch, parameters, learn, epoch), "parameters binary"
            ).collect()
            parameters = np.mean(
                [np.frombuffer(replica.parameters, np.float32) for replica in replicas],
                axis=0,
            )
    finally:
        sharded.unpersist()
    return parameters


def _run_epoch(
    parameters: np.ndarray, learn: Callable, epoch: int, batches: Batches
) -> Batches:
    parameters = parameters.copy()
    for batch in batches:
        learn(parameters, batch, epoch)
    yield pa.record_batch({"parameters": [parameters.tobytes()]})
