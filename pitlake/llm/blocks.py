"""Corpus-wide lookups for every word position, without a Spark row per position.

The corpus is stored as compressed blocks of whole documents. Each block pre-aggregates its duplicate keys and emits
one request row per hash bucket, with packed arrays of its distinct keys in that bucket. Requests are grouped by
bucket and resolved, then the results are cogrouped with the texts by block. A key therefore adds only a few shuffle
bytes per block that contains it, which avoids skew: a hot key that makes up a third of the corpus costs no more than
any other common key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from pitlake.llm.text import iter_chunks, to_binary_array, texts_to_bytes, sanitize_text
from pitlake.storage.scratch import save_with_metrics

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class BlockedCorpus:
    """A materialised corpus. Each row has a ``block`` id, the ``part`` of the corpus, and the packed ``documents``."""

    rows: DataFrame
    buckets: int

    @classmethod
    def store(
        cls,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int,
        part: Column | int = 0,
    ) -> BlockedCorpus:
        """Pack documents into blocks within each partition, without a shuffle. Each block has one ``part`` value.

        There is one bucket for each ``block_bytes`` of text, so a bucket is about as large as a block.
        """

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_id in batch["part"].unique():
                    part_batch = batch.filter(pc.equal(batch["part"], part_id))
                    for chunk in iter_chunks(part_batch["text"], block_bytes):
                        size = part_batch["text"][chunk].nbytes
                        compressed = _compress_documents(part_batch[chunk])
                        yield pa.record_batch(
                            {
                                "part": [part_id.as_py()],
                                "size": [size],
                                "documents": [compressed],
                            }
                        )

        columns = (
            col(id_column).cast("long").alias("id"),
            sanitize_text(text_column).alias("text"),
            lit(part).alias("part"),
        )
        packed_df = docs.select(*columns).mapInArrow(
            pack_blocks, "part long, size long, documents binary"
        )
        # Block ids are assigned at write time, so a task retry cannot change an id that has already been read.
        blocks_df, (total_bytes,) = save_with_metrics(
            packed_df.withColumn("block", monotonically_increasing_id()), "sum(size)"
        )
        return cls(blocks_df.drop("size"), (total_bytes or 0) // block_bytes + 1)

    def only(self, part: int) -> BlockedCorpus:
        """Filter the corpus to the blocks of the given ``part``."""
        return BlockedCorpus(self.rows.filter(col("part") == part), self.buckets)

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from func(Block.unpack(batch, row_index)).to_batches()

        return self.rows.mapInArrow(process_batches, schema)

    def meet(
        self,
        lookup_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``lookup_df`` by block and apply ``func`` to each block and its (possibly empty) lookup rows."""

        def process_cogroup(block_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
            return func(Block.unpack(block_table, 0), lookup_table)

        return (
            self.rows.groupBy("block")
            .cogroup(lookup_df.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )


@dataclass(frozen=True)
class Block:
    """The documents of one block, in a stable order."""

    number: int
    part: int
    ids: pa.Array
    texts: pa.Array

    @classmethod
    def unpack(cls, blocks: pa.Table | pa.RecordBatch, row_index: int) -> Block:
        """Deserialise one row of the stored corpus."""
        documents = pa.ipc.open_stream(
            blocks["documents"][row_index].as_buffer()
        ).read_next_batch()
        texts = documents["text"].cast(pa.string())
        return cls(
            blocks["block"][row_index].as_py(),
            blocks["part"][row_index].as_py(),
            documents["id"],
            texts,
        )


def _compress_documents(documents: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_batch(documents)
    return sink.getvalue().to_pybytes()


def wrap(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column with one entry per segment defined by ``offsets``."""
    return to_binary_array(np.ascontiguousarray(values), offsets * values.itemsize)


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into concatenated values and segment offsets. The inverse of ``wrap``."""
    data, byte_offsets = texts_to_bytes(packed.combine_chunks())
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize
