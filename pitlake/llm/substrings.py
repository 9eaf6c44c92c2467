"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences yield every residue (Burkhardt and
Kaerkkaeinen, CPM 2003). For any two occurrences of a window, there is a common offset smaller than the period at which
both positions are in the cover. Only the short anchors at cover positions therefore need to be compared across the
corpus, and only repeated anchors are extended to full windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitlake.llm.arrays import (
    sizes_to_offsets,
    run_offsets,
    hash_to_bucket,
    concat_ranges,
    window_hashes,
)
from pitlake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, unpack_arrays, wrap
from pitlake.llm.text import Words

_KEYS_SCHEMA = "bucket long, block long, keys binary"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover all residues modulo ``period``."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation; windows are matched against the original
    input. Returns one row per input row with the integer id, ``n_words``, ``n_removed`` and ``kept_text`` (the
    remaining words joined by single spaces). Other columns are ignored. Null text is treated as empty, and texts
    shorter than a window keep all their words. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching.

    Windows are identified by a 64-bit hash. With about a million windows per block or bucket, the probability that a
    hash collision wrongly removes a window from a block is below one in ten million.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window's length")
    blocks = BlockedCorpus.store(docs, id_column, text_column, block_bytes)
    search = _PassageSearch(window, period, difference_cover(period), blocks.buckets)
    anchors = blocks.map(search.send_anchors, _KEYS_SCHEMA)
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _find_shared_anchors, _KEYS_SCHEMA
    )
    windows = blocks.meet(
        shared_anchors, search.extend_anchors, f"{_KEYS_SCHEMA}, first_ids binary"
    )
    duplicates = windows.groupBy("bucket").applyInArrow(
        _find_repeated_windows, f"{_KEYS_SCHEMA}, first_ids binary"
    )
    deduplicated = blocks.meet(
        duplicates,
        search.remove_windows,
        "id long, n_words long, n_removed long, kept_text string",
    )
    return deduplicated.withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _PassageSearch:
    """The three deduplication stages that scan a block's texts."""

    window: int
    period: int
    cover: tuple[int, ...]
    buckets: int

    def send_anchors(self, block: Block) -> pa.Table:
        """Emit the block's distinct anchor keys, grouped by bucket.

        A hash collision only costs an extra anchor extension, so 32-bit keys are sufficient within a bucket.
        """
        words = Words.between_spaces(block.texts)
        keys = np.sort(self._anchors(words, words.hashes())[1])
        keys = keys[run_offsets(keys)[:-1]]
        return _build_requests(block, keys >> 32, keys=keys.astype(np.uint32))

    def extend_anchors(self, block: Block, responses: pa.Table) -> pa.Table:
        """Emit the distinct windows containing repeated anchors, each with its minimum document id in this block."""
        words = Words.between_spaces(block.texts)
        hashes = words.hashes()
        positions, anchors = self._anchors(words, hashes)
        low_bits, offsets = unpack_arrays(responses["keys"], np.uint32)
        shared_anchors = (
            np.repeat(responses["bucket"].to_numpy(), np.diff(offsets)) << 32 | low_bits
        )
        sorted_anchors = np.sort(anchors)
        is_repeated = np.zeros(len(hashes), bool)
        is_repeated[positions] = (
            _find_first_indices(
                anchors,
                np.append(
                    shared_anchors,
                    sorted_anchors[1:][sorted_anchors[1:] == sorted_anchors[:-1]],
                ),
            )
            >= 0
        )

        starts, ids = self._windows(block, words)
        prefix_counts = sizes_to_offsets(is_repeated)
        has_repeated_anchor = (
            prefix_counts[starts + self.period] > prefix_counts[starts]
        )
        starts, ids = starts[has_repeated_anchor], ids[has_repeated_anchor]
        keys = window_hashes(hashes, starts, self.window)
        order = np.argsort(keys)
        run_starts = run_offsets(keys[order])[:-1]
        min_ids, max_ids = (
            ufunc.reduceat(ids[order], run_starts) for ufunc in (np.minimum, np.maximum)
        )
        # Emit a window twice if several documents in this block share it, so it is detected like any other duplicate.
        emit_indices = np.append(
            order[run_starts], order[run_starts][max_ids > min_ids]
        )
        ids = np.append(min_ids, max_ids[max_ids > min_ids])
        buckets = hash_to_bucket(
            window_hashes(hashes, starts[emit_indices], self.window, seed=2),
            self.buckets,
        )
        order = np.argsort(buckets << 32 | emit_indices)
        return _build_requests(
            block, buckets[order], keys=keys[emit_indices[order]], first_ids=ids[order]
        )

    def remove_windows(self, block: Block, responses: pa.Table) -> pa.Table:
        """Remove from each document the windows that also occur in a document with a smaller id."""
        words = Words.between_spaces(block.texts)
        starts, ids = self._windows(block, words)
        match_indices = _find_first_indices(
            window_hashes(words.hashes(), starts, self.window),
            unpack_arrays(responses["keys"], np.uint64)[0],
        )
        has_match = match_indices >= 0
        duplicate_starts = starts[has_match][
            ids[has_match]
            > unpack_arrays(responses["first_ids"], np.int64)[0][
                match_indices[has_match]
            ]
        ]
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        n_removed = np.diff(sizes_to_offsets(is_removed)[words.bounds])
        return pa.table(
            {
                "id": block.ids,
                "n_words": words.counts,
                "n_removed": n_removed,
                "kept_text": words.joined(~is_removed),
            }
        )

    def _anchors(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cover positions and their anchor keys (bucket in the high bits, hash in the low 32 bits)."""
        anchor_length = self.window - self.period + 1
        ngram_counts = np.maximum(words.counts - anchor_length + 1, 0)
        in_cover = np.isin(np.arange(self.period), self.cover)[
            concat_ranges(0, ngram_counts) % self.period
        ]
        positions = concat_ranges(words.bounds[:-1], ngram_counts)[in_cover]
        keys = window_hashes(hashes, positions, anchor_length)
        return positions, hash_to_bucket(keys, self.buckets) << 32 | keys.astype(
            np.uint32
        )

    def _windows(self, block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start position and document id, skipping documents with a null id."""
        window_counts = np.maximum(
            words.counts - self.window + 1, 0
        ) * block.ids.is_valid().to_numpy(zero_copy_only=False)
        return concat_ranges(words.bounds[:-1], window_counts), np.repeat(
            block.ids.fill_null(0).to_numpy(), window_counts
        )


def _find_first_indices(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in ``value_set``, or -1 if absent."""
    return pc.index_in(keys, pa.array(value_set)).fill_null(-1).to_numpy()


def _build_requests(
    block: Block, buckets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    offsets = run_offsets(buckets)
    routing_keys = {
        "bucket": buckets[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block.number),
    }
    return pa.table(
        routing_keys | {name: wrap(values, offsets) for name, values in columns.items()}
    )


def _build_responses(
    parcels: pa.Table, offsets: np.ndarray, mask: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build a response to each request's source block from the entries selected by ``mask``, omitting empty ones."""
    offsets = sizes_to_offsets(mask)[offsets]
    routing_keys = {"bucket": parcels["bucket"], "block": parcels["block"]}
    payload = {name: wrap(values[mask], offsets) for name, values in columns.items()}
    return pa.table(routing_keys | payload).filter(np.diff(offsets) > 0)


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    keys, offsets = unpack_arrays(parcels["keys"], np.uint32)
    sorted_keys = np.sort(keys)
    return _build_responses(
        parcels,
        offsets,
        _find_first_indices(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        >= 0,
        keys=keys,
    )


def _find_repeated_windows(parcels: pa.Table) -> pa.Table:
    keys, offsets = unpack_arrays(parcels["keys"], np.uint64)
    ids = unpack_arrays(parcels["first_ids"], np.int64)[0]
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    min_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, key_indices, ids)
    return _build_responses(
        parcels,
        offsets,
        ids > min_ids[key_indices],
        keys=keys,
        first_ids=min_ids[key_indices],
    )
