"""Vectorized SentencePiece byte-pair encoding (BPE) and decoding on flat arrays.

Tokens never cross word boundaries, so each distinct word in a chunk is encoded once. Each round merges the leftmost
lowest-rank pair in every word simultaneously, then compacts the arrays and drops fully merged words.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from pitlake.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    iter_segment_slices,
    run_offsets,
)
from pitlake.llm.text import to_binary_array, to_list_array, map_texts, texts_to_bytes

_SPACE_MARKER = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_MERGED_AWAY, _UNKNOWN = -2, -1
# Each merge in a word costs a full round, so words with more characters use an equivalent priority queue algorithm.
_LONG_WORD = 512
# Larger chunks benefit more from word deduplication.
_CHUNK_BYTES = 2 << 20
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class Vocabulary:
    """Array-backed SentencePiece vocabulary.

    ``ranks`` and ``merged`` are aligned with ``pairs``, with a trailing sentinel for pairs that have no merge rule.
    """

    surfaces: pa.Array
    characters: pd.Index
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    is_control: np.ndarray
    opens_word: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Load a BPE model, which must use byte fallback and no normalisation other than a leading space."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        surface_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = {
            piece_id: surface.encode() for surface, piece_id in surface_to_id.items()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        code_point_to_id = {
            ord(surface): piece_id
            for surface, piece_id in surface_to_id.items()
            if len(surface) == 1
        }
        merges = {
            surface_to_id[surface[:split]] << 32
            | surface_to_id[surface[split:]]: piece_id
            for surface, piece_id in surface_to_id.items()
            for split in range(1, len(surface))
            if surface[:split] in surface_to_id and surface[split:] in surface_to_id
        }
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )[1]
        vocabulary = cls(
            surfaces=pa.array(
                [
                    surfaces.get(piece_id) or model.decode([piece_id]).encode()
                    for piece_id in all_ids
                ]
            ),
            characters=pd.Index(list(code_point_to_id), dtype=np.uint32),
            character_ids=np.array([*code_point_to_id.values(), _UNKNOWN], np.int32),
            byte_ids=np.array(byte_ids, np.int32),
            pairs=pd.Index(list(merges), dtype=np.int64),
            ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            merged=np.array([*merges.values(), _UNKNOWN], np.int32),
            is_control=np.array([model.is_control(piece_id) for piece_id in all_ids]),
            opens_word=np.array(
                [
                    model.id_to_piece(piece_id).startswith(_SPACE_MARKER)
                    for piece_id in all_ids
                ]
            ),
        )
        samples = [
            "  Ａ\tﬁ  \U0010ffff ",
            *(
                a + b
                for a, b in zip(list(surface_to_id)[::16], list(surface_to_id)[7::16])
            ),
        ]
        spans_words = any(" " in surface.lstrip(" ") for surface in surface_to_id)
        if spans_words or vocabulary.encode(
            pa.array(samples)
        ).to_pylist() != model.encode(samples, num_threads=1):
            raise ValueError(
                f"{model_file} is not a byte-pair model with byte fallback and no normalisation"
            )
        return vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARKER, " "), " "
        )
        data, text_offsets = texts_to_bytes(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary.view(pa.string())).take(
            words.indices
        )
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        if not self.is_control[ids].any():
            data, piece_offsets = texts_to_bytes(self.surfaces.take(ids))
            list_starts = offsets[:-1][np.diff(offsets) > 0]
            prefix_positions = piece_offsets[
                list_starts[self.opens_word[ids[list_starts]]]
            ]
            text_offsets = piece_offsets[offsets] - np.searchsorted(
                prefix_positions, piece_offsets[offsets]
            )
            try:
                return to_binary_array(
                    np.delete(data, prefix_positions), text_offsets
                ).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array(
            [self._decode_irregular(id_list) for id_list in id_lists.to_pylist()],
            pa.string(),
        )

    def _decode_irregular(self, ids: list[int]) -> str:
        """Decode ids the encoder cannot produce, skipping control tokens and mapping each invalid byte to U+FFFD."""
        runs = [
            list(run)
            for is_control, run in groupby(ids, self.is_control.__getitem__)
            if not is_control
        ]
        text = "".join(
            b"".join(self.surfaces.take(run).to_pylist()).decode(
                errors="surrogateescape"
            )
            for run in runs
        )
        return _INVALID_UTF8_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}",
            text[1:] if runs and self.opens_word[runs[0][0]] else text,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = texts_to_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        symbols = self.character_ids[self.characters.get_indexer(code_points)]
        lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        word_ids = segment_ids(lengths).astype(np.int32)
        for word_id in np.flatnonzero(lengths > _LONG_WORD):
            self._merge_by_queue(symbols[offsets[word_id] : offsets[word_id + 1]])
        positions = np.flatnonzero((lengths <= _LONG_WORD)[word_ids]).astype(np.int32)
        self._merge_in_rounds(symbols, positions, word_ids[positions])

        # Emit each token's id at its first byte. Out-of-vocabulary characters fall back to one id per byte.
        is_lead_byte = data & 0xC0 != 0x80
        ids = symbols[np.cumsum(is_lead_byte) - 1]
        needs_fallback = ids == _UNKNOWN
        ids[needs_fallback] = self.byte_ids[data[needs_fallback]]
        token_starts = np.flatnonzero(
            needs_fallback | is_lead_byte & (ids != _MERGED_AWAY)
        )
        return to_list_array(
            ids[token_starts], np.searchsorted(token_starts, byte_offsets)
        )

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """Merge the symbols at ``positions`` in place, within word boundaries.

        ``pair_ids[i]`` indexes the merge rule for active symbols ``i`` and ``i + 1``.
        """
        pair_ids = np.full(len(positions), -1, np.int32)
        changed = np.arange(len(positions) - 1)
        while len(positions):
            changed = changed[(changed >= 0) & (changed < len(positions) - 1)]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            pair_ids[changed] = self._pair(
                symbols[positions[changed]], symbols[positions[changed + 1]]
            )
            offsets = run_offsets(word_ids)
            best_merges = np.minimum.reduceat(
                self.ranks[pair_ids].astype(np.int64) << 32 | np.arange(len(pair_ids)),
                offsets[:-1],
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            left = best_merges[has_merge] & 0xFFFFFFFF
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self.merged[pair_ids[left]],
                _MERGED_AWAY,
            )
            pair_ids[left] = -1
            active = np.repeat(has_merge, np.diff(offsets))
            active[left + 1] = False
            active = np.flatnonzero(active)
            positions = positions[active]
            word_ids = word_ids[active]
            pair_ids = pair_ids[active]
            left += (
                sizes_to_offsets(np.diff(offsets)[has_merge] - 1)[:-1]
                - offsets[:-1][has_merge]
            )
            changed = np.append(left - 1, left)

    def _merge_by_queue(self, symbols: np.ndarray) -> None:
        """Merge one word's symbols in place in O(n log n) time using a priority queue, skipping stale entries."""
        ids, size = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def make_entry(left: int, pair_id: int) -> tuple[int, ...]:
            return (
                self.ranks.item(pair_id),
                left,
                ids[left],
                ids[next_pos[left]],
                self.merged.item(pair_id),
            )

        pair_ids = self._pair(symbols[:-1], symbols[1:]).tolist()
        queue = sorted(
            make_entry(left, pair_id)
            for left, pair_id in enumerate(pair_ids)
            if pair_id >= 0
        )
        while queue:
            _, left, left_id, right_id, merged_id = heapq.heappop(queue)
            right = next_pos[left]
            if ids[left] != left_id or ids[right] != right_id:
                continue
            ids[left], ids[right] = merged_id, _MERGED_AWAY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for start in (prev_pos[left], left):
                if (
                    start >= 0
                    and next_pos[start] < size
                    and (key := ids[start] << 32 | ids[next_pos[start]]) in self.pairs
                ):
                    heapq.heappush(queue, make_entry(start, self.pairs.get_loc(key)))
        symbols[:] = ids


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text, without BOS or EOS tokens.

    Null or empty text yields an empty list. Rows are encoded independently, including duplicates, and other columns
    are preserved.
    """
    return docs.withColumn(
        "token_ids",
        map_texts(vocabulary.encode, text_column, "array<int>", _CHUNK_BYTES),
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of token ids.

    Null lists are treated as empty, null ids are skipped, and out-of-range ids raise an error.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in iter_segment_slices(
                id_lists.offsets.to_numpy(), _CHUNK_BYTES // 4
            ):
                yield vocabulary.decode(id_lists[chunk])

    non_null_ids = coalesce(
        array_compact(col(ids_column).cast("array<int>")), array().cast("array<int>")
    )
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(non_null_ids))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF to avoid a second round trip to Python."""

    def encode_and_decode_chunk(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result = map_texts(
        encode_and_decode_chunk,
        text_column,
        "token_ids array<int>, decoded string",
        _CHUNK_BYTES,
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
