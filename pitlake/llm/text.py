"""Flat byte and word array representations of text, and helpers for applying vectorized kernels to text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

from pitlake.llm.arrays import iter_segment_slices, mix64, concat_ranges

CHUNK_BYTES = 1 << 19

# Lookup tables for bytes.translate that flag the bytes belonging to a word.
_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Matches a character from a script written without spaces (treated as its own word), or non-ASCII punctuation.
_UNICODE_WORD_BREAK = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8 strings, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets (the inverse of ``texts_to_bytes``)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of about ``chunk_bytes`` bytes, to limit memory use regardless of batch size."""
    return iter_segment_slices(texts_to_bytes(texts)[1], chunk_bytes)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    column: str,
    return_type: str | DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, passing it chunks of whole, non-null texts."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                yield kernel(texts[chunk].cast(pa.string()))

    return arrow_udf(apply_kernel, return_type)(sanitize_text(column))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace without normalisation."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words for case- and punctuation-insensitive matching."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _UNICODE_WORD_BREAK, r" \1 "
            ),
            _ALPHANUMERIC,
        )

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        prefixed, text_offsets = texts_to_bytes(
            pc.binary_join_element_wise("", texts, " ")
        )
        # Pad the buffer so an 8-byte read from any position in a word stays in bounds.
        data = prefixed.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = transitions[::2] + 1
        ends = transitions[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        acc = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_word_ids = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_chunks = (
            uint64_view[self.starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        )
        np.add.at(acc, word_ids, mix64(tail_chunks ^ mix64(byte_offsets)))
        return mix64(acc + lengths.astype(np.uint64))

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if given."""
        word_ids = np.arange(len(self.starts)) if mask is None else np.flatnonzero(mask)
        separators_and_words = to_binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        word_lists = to_list_array(
            separators_and_words.take(2 * word_ids + 1),
            np.searchsorted(word_ids, self.bounds),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ")).view(pa.string())
