"""Bloom filter prefiltering to avoid shuffling rows that an operation cannot affect.

Most keys in a large table are unique, and most stored keys are absent from any given batch. A Bloom filter of the
relevant keys lets all other rows skip the shuffle. Rows that pass the filter still go through the exact operation, so a
false positive only costs extra shuffling. The filter is capped at about 50 MB and becomes progressively less effective
beyond roughly 50 million keys.

Inputs are read more than once, so they must be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftrightunsigned, xxhash64

from pitlake.operators.columns import quoted
from pitlake.storage.sizing import input_bytes, is_large

_MIN_BLOCKS, _MAX_BLOCKS = 1 << 14, 1 << 19
_INPUT_BYTES_PER_BLOCK = 512
# A key sets one bit in each word of its block.
_BITS = {
    f"_word_{index}": f"shiftleft(1L, int(shiftright(_bits, {6 * index}) & 63))"
    for index in range(8)
}


@dataclass(frozen=True)
class KeyBloomFilter:
    """A split-block Bloom filter of ``size`` blocks, stored as a DataFrame with one row per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], min_rows: int = 1
    ) -> KeyBloomFilter:
        """Build a filter of the keys that occur in at least ``min_rows`` rows. Only key hashes are shuffled."""
        size = min(
            max(
                1 << (input_bytes(df) // _INPUT_BYTES_PER_BLOCK).bit_length(),
                _MIN_BLOCKS,
            ),
            _MAX_BLOCKS,
        )
        hashes = (
            df.groupBy(_hash(key_cols).alias("hash"))
            .count()
            .filter(col("count") >= min_rows)
        )
        position_cols = _place(col("hash"), size)
        # Each task has few hashes per block, so shuffling hashes is cheaper than shuffling partially aggregated blocks.
        by_block = (
            hashes.select("hash")
            .repartition(position_cols["_block"])
            .withColumns(position_cols)
        )
        return cls(
            by_block.groupBy("_block").agg(
                *(expr(f"bit_or({mask}) AS {word}") for word, mask in _BITS.items())
            ),
            size,
        )

    def saved(self, save: Callable[[DataFrame], DataFrame]) -> KeyBloomFilter:
        """Return a copy of the filter materialised with ``save``, for reuse across jobs."""
        return replace(self, blocks=save(self.blocks))

    def split(
        self, df: DataFrame, key_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches. Key types must match those of the filter."""
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BITS.items()
        )
        probed = df.withColumns(_place(_hash(key_cols), self.size)).join(
            broadcast(self.blocks), "_block", "left"
        )
        might_contain = expr(f"coalesce({all_bits_set}, false)")
        columns = list(map(quoted, df.columns))
        return probed.filter(~might_contain).selectExpr(*columns), probed.filter(
            might_contain
        ).selectExpr(*columns)


def _hash(key_cols: Sequence[str]) -> Column:
    """Hash the key to 40 bits, which shuffle less than 64 and keep collisions rarer than filter false positives."""
    return shiftrightunsigned(xxhash64(*map(quoted, key_cols)), 24)


def _place(key_hash: Column, num_blocks: int) -> dict[str, Column]:
    return {"_block": key_hash.bitwiseAND(num_blocks - 1), "_bits": xxhash64(key_hash)}


def apply_to_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``df``. For large tables, only rows with potentially duplicate keys go through it.

    ``transform`` must process each key independently and leave rows with a unique key unchanged, apart from adding
    null columns.
    """
    if not is_large(df):
        return transform(df)
    unique_rows, candidates = KeyBloomFilter.of(df, key_cols, min_rows=2).split(
        df, key_cols
    )
    return transform(candidates).unionByName(unique_rows, allowMissingColumns=True)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose key may be in ``keys``. An exact join must follow to remove false positives.

    Returns ``df`` unfiltered if it is small or the key types differ.
    """
    if not is_large(df) or any(
        df.schema[name].dataType != keys.schema[name].dataType for name in key_cols
    ):
        return df
    return KeyBloomFilter.of(keys, key_cols).split(df, key_cols)[1]
