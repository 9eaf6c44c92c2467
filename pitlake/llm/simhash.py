"""Near-duplicate detection using SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, WWW 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from pitlake.llm.arrays import segment_ids, run_offsets, concat_ranges
from pitlake.llm.text import Words, map_texts
from pitlake.operators.components import component_roots, union_find
from pitlake.operators.dedup import deduplicate_by_precedence
from pitlake.storage.scratch import (
    intermediates,
    materialize,
    materialized,
    save_with_metrics,
)

TILE_ROWS = 512
_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long, by strict bitwise majority of its shingles' XXH64 hashes.

    Shingles are consecutive words, ASCII-lowercased and joined by a space; every occurrence counts. A text with fewer
    than ``shingle_words`` words forms one shingle. Null or blank text has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), text_column, "long")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, so all null and blank texts
    share a component. Other columns are ignored. Edges depend only on text, even when ids are duplicated.
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = materialize(
        docs.select(
            col(id_column).alias("id"),
            fingerprint(text_column, shingle_words).alias("bits"),
        )
    )
    groups = fingerprints.join(
        _assign_component_ids(fingerprints, max_distance).drop("id").hint("merge"),
        "bits",
    )
    return groups.select("id", "bits", "first").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, choosing the smallest id and preserving all columns.

    Null ids sort last. Ties are broken by text hash, then arbitrarily.

    Documents are anti-joined against a materialized exclusion list. As long as Spark can broadcast that list, text is
    shuffled only for retained rows that have duplicates with the same id and text.
    """
    row_key = struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("digest"),
    ).alias("id")
    with materialized(
        docs.select(row_key, fingerprint(text_column, shingle_words).alias("bits"))
    ) as fingerprints:
        canonical = (
            _assign_component_ids(fingerprints, max_distance)
            .filter("id = first")
            .selectExpr("id", "true AS one_stays")
        )
        duplicates = (
            fingerprints.groupBy("id")
            .count()
            .join(canonical, "id", "left")
            .filter("one_stays IS NULL OR count > 1")
        )
        duplicates, (n_tied_keys,) = save_with_metrics(
            duplicates.drop("count"), "count(one_stays)"
        )
    keyed_docs = docs.select(row_key, struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicates, "id", "left_anti")
    if n_tied_keys:
        deduplicated = deduplicated.union(
            deduplicate_by_precedence(
                keyed_docs.join(duplicates.filter("one_stays"), "id", "left_semi"),
                ["id"],
                [],
            )
        )
    return deduplicated.select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    matched_blocks: int = 2,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and distinct on ``bits``. Each is split into ``max_distance + matched_blocks``
    blocks, so a matching pair agrees on at least ``matched_blocks`` of them. Every combination of that many blocks is
    a join key. Skewed keys with more than ``tile_rows`` fingerprints are salted into tiles, and each pair of tiles is
    compared in its own cell. The join checks Hamming distances incrementally and emits only a spanning forest, so the
    edge count grows linearly with the size of a near-duplicate cluster while preserving connectivity.
    """
    n_blocks = max_distance + matched_blocks
    if max_distance < 0 or matched_blocks < 1 or n_blocks > 64:
        raise ValueError(
            "the distance and the matched blocks must add up to between 1 and 64"
        )
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, matched_blocks)], np.uint64
    ).view(np.int64)
    join_keys = [
        xxhash64(lit(mask), col("bits").bitwiseAND(mask)) for mask in masks.tolist()
    ]
    keyed = fingerprints.select("bits", explode(array(*join_keys)).alias("key"))
    tile_counts = keyed.groupBy("key").agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    cells = (
        keyed.join(materialize(tile_counts.filter("tiles > 1")), "key", "left")
        .selectExpr("bits", "key", "coalesce(tiles, 1) AS tiles")
        .selectExpr(
            "*",
            "pmod(xxhash64(bits), tiles) AS tile",
            "explode(sequence(0L, tiles - 1)) AS other",
        )
        .filter("tile != other OR tiles = 1")
        .selectExpr(
            "xxhash64(key, least(tile, other), greatest(tile, other)) AS cell", "bits"
        )
    )
    partitioned = cells.repartition("cell").sortWithinPartitions("cell")
    return partitioned.mapInArrow(partial(_join_cells, max_distance), "a long, b long")


def _assign_component_ids(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``bits`` value with its minimum ``id`` and its component's minimum id as ``first``."""
    with intermediates(fingerprints.sparkSession) as save:
        distinct = save(fingerprints.groupBy("bits").agg(F.min("id").alias("id")))
        roots = component_roots(find_hamming_edges(distinct, max_distance)).toDF(
            "bits", "root"
        )
        with_roots = save(
            distinct.join(roots, "bits", "left").withColumn(
                "root", coalesce("root", "bits")
            )
        )
        component_ids = save(with_roots.groupBy("root").agg(F.min("id").alias("first")))
        return materialize(
            with_roots.join(component_ids.hint("merge"), "root").drop("root")
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.between_spaces(Words.between_spaces(pc.ascii_lower(texts)).joined())
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    text_ids = segment_ids(shingle_counts)
    last_word = np.minimum(first_word + shingle_words, words.bounds[1:][text_ids]) - 1
    shingles = map(
        words.data.__getitem__,
        map(
            slice,
            memoryview(words.starts[first_word]),
            memoryview(words.ends[last_word]),
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word)
    )
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _join_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join rows sorted by cell, buffering each batch's last cell because it may continue in the next batch."""
    cells = bits = np.zeros(0, np.int64)
    for batch in batches:
        cells = np.append(cells, batch["cell"])
        bits = np.append(bits, batch["bits"])
        last_cell_start = run_offsets(cells)[-2]
        yield _find_spanning_edges(
            cells[:last_cell_start], bits[:last_cell_start], max_distance
        )
        cells = cells[last_cell_start:]
        bits = bits[last_cell_start:]
    yield _find_spanning_edges(cells, bits, max_distance)


def _find_spanning_edges(
    cells: np.ndarray, bits: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    distinct, vertex_ids = np.unique(bits, return_inverse=True)
    roots = np.arange(len(distinct))
    left = np.arange(len(bits))
    unsigned = bits.view(np.uint64)
    offsets = run_offsets(cells)
    cell_ends = np.repeat(offsets[1:], np.diff(offsets))
    for gap in count(1):
        left = left[left + gap < cell_ends[left]]
        if not len(left):
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            return pa.record_batch(
                {"a": distinct[roots[non_roots]], "b": distinct[non_roots]}
            )
        matches = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + gap]) <= max_distance
        ]
        roots = union_find(roots, vertex_ids[matches], vertex_ids[matches + gap])
