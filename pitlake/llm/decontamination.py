"""Detection of verbatim or paraphrased benchmark items in the documents of a corpus.

A latent semantic space is fitted to the benchmark's passages, and every corpus passage is projected into it. A passage
is a candidate if its cosine similarity to a benchmark passage is high both there and in the full TF-IDF space. An
exact index also makes every word n-gram shared with an item a candidate, regardless of similarity. Each candidate is
verified against the whole item, using the longest common subsequence of the surrounding words and whether they
contain the answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from pitlake.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    iter_segment_slices,
    run_offsets,
    concat_ranges,
    window_hashes,
)
from pitlake.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    count_passage_frequencies,
)
from pitlake.llm.text import Words, map_texts, sanitize_text
from pitlake.operators.columns import quoted
from pitlake.storage.scratch import IterationResults, materialize

INDEX_BYTES = 1 << 18
_SCORE_BATCH_SIZE = 1 << 19
_NGRAM_MATCH_BATCH_SIZE = 1 << 16
_LEAK_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("overlap", pa.float64()), ("has_answer", pa.bool_())]
)
_LEAKS_SPARK_TYPE = "array<struct<item_id: long, overlap: double, has_answer: boolean>>"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    ``overlap`` is the fraction of the item's words that appear in order in a window of the document. It must reach
    ``min_overlap``, or ``min_overlap_with_answer`` if the window also contains the answer verbatim. An item without
    an answer is treated as a completion task whose answer is its last ``closing_words`` words. A document that shares
    ``quoted_words`` consecutive words with the item matches regardless of overlap.

    ``min_cosine`` is the cosine similarity at which two full passages become candidates; it is scaled down for items
    shorter than a passage, which can cover only part of one. The latent space has one dimension for every
    ``passages_per_dimension`` passages, clipped to ``ranks``. Latent similarity is only an estimate, so the exact
    similarity is computed for any pair that reaches ``latent_share`` of the threshold.
    """

    ranks: tuple[int, int] = (64, 512)
    passages_per_dimension: int = 3
    min_cosine: float = 0.33
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    closing_words: int = 5
    quoted_words: int = 13
    latent_share: float = 0.5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    text: str = "text",
    answer: str | None = None,
    output: str = "leaks",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add an ``output`` column listing the benchmark items found anywhere in each text, sorted by id.

    Each entry has an ``item_id``, ``overlap`` and ``has_answer``. ``benchmark`` has an integer ``item_id``, a ``text``
    and optionally the column named by ``answer``. Matching ignores case and punctuation. Texts and items that are null,
    empty or have no words never match, and a null answer is treated as missing. Duplicate items count once, a null
    ``item_id`` is reported as null, and each document row is evaluated independently.

    Each task receives an index of about ``index_bytes`` of benchmark text and searches its own partition. A larger
    benchmark is sharded into several indexes, each of which takes one pass over the corpus and stores only its
    matches. No text is shuffled unless the matches are too large for Spark to broadcast.
    """
    answer_column = lit("") if answer is None else sanitize_text(answer)
    items_df = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text("text").alias("text"),
        answer_column.alias("answer"),
    )
    total_bytes = items_df.agg(
        F.sum(octet_length("text") + octet_length("answer") + 8)
    ).first()[0]
    if not total_bytes:
        return docs.withColumn(output, array().cast(_LEAKS_SPARK_TYPE))
    idf = compute_idf(
        count_passage_frequencies(docs.select(sanitize_text(text).alias("text")))
    )
    num_shards = -(-total_bytes // index_bytes)
    shard_id = pmod(xxhash64(*items_df.columns), lit(num_shards))
    search_exprs = (
        _BenchmarkIndex.build(items_df.where(shard_id == i), idf, criteria).search(text)
        for i in range(num_shards)
    )
    if num_shards > 1:
        return _search_in_passes(docs, search_exprs, text, output)
    return docs.withColumn(output, sort_array(array_distinct(next(search_exprs))))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, leaving the rest unchanged."""
    leaks_column = "leaks" + "_" * max(map(len, docs.columns))
    return (
        find_leaks(docs, benchmark, output=leaks_column, **options)
        .where(F.size(leaks_column) == 0)
        .drop(leaks_column)
    )


def _search_in_passes(
    docs: DataFrame, search_exprs: Iterable[Column], text: str, output: str
) -> DataFrame:
    """Run the searches sequentially, storing leaks keyed by text digest, then join the leaks back to the documents."""
    digest = unhex(sha2(sanitize_text(text), 256)).alias("digest")
    pass_results = IterationResults(docs.sparkSession)
    for search_expr in search_exprs:
        pass_results.save(
            docs.select(digest, explode(search_expr).alias("leak")).distinct()
        )
    leaks_df = materialize(
        pass_results.all()
        .groupBy("digest")
        .agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    joined_df = docs.select(digest, struct("*").alias("row")).join(
        leaks_df, "digest", "left"
    )
    row = col("row").withField(
        quoted(output), coalesce("leaks", array().cast(_LEAKS_SPARK_TYPE))
    )
    return joined_df.select(row.alias("row")).select("row.*")


def common_subsequence_length(
    position_masks: dict[int, int], size: int, words: list[int]
) -> int:
    """Return the LCS length of ``words`` and a sequence of ``size`` words, using Hyyroe's bit-parallel algorithm.

    ``position_masks`` maps each word of that sequence to a bitmask of its positions.
    """
    unmatched = full_mask = (1 << size) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matches = unmatched & word_mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return size - unmatched.bit_count()


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    places: dict[int, int]
    answer: np.ndarray

    @classmethod
    def of(
        cls, item_id: int | None, words: np.ndarray, answer: np.ndarray
    ) -> _BenchmarkItem:
        position_masks = defaultdict(int)
        for position, word in enumerate(words.tolist()):
            position_masks[word] |= 1 << position
        return cls(item_id, words, dict(position_masks), answer)

    def check(
        self, document: np.ndarray, start: int, criteria: MatchCriteria
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the item begins near word ``start`` of the document, else ``None``."""
        size = len(self.words)
        padding = PASSAGE_WORDS + size // 4
        window = document[
            max(start - padding, 0) : max(start + size + len(self.answer) + padding, 0)
        ]
        lcs_length = common_subsequence_length(self.places, size, window.tolist())
        has_answer = self.answer.tobytes() in window.tobytes()
        meets_threshold = lcs_length / size >= (
            criteria.min_overlap_with_answer if has_answer else criteria.min_overlap
        )
        if (
            meets_threshold
            or lcs_length >= criteria.quoted_words
            and _has_common_ngram(self.words, window, criteria.quoted_words)
        ):
            return lcs_length / size, has_answer
        return None


def _has_common_ngram(a: np.ndarray, b: np.ndarray, size: int) -> bool:
    return np.isin(
        *(
            window_hashes(words, np.arange(len(words) - size + 1), size)
            for words in (a, b)
        )
    ).any()


def _runs(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position within that text of every n-gram of ``size`` words."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    text_indices = segment_ids(counts)
    starts = concat_ranges(0, counts)
    return (
        window_hashes(hashes, offsets[text_indices] + starts, size),
        text_indices,
        starts,
    )


@dataclass(frozen=True)
class _NgramIndex:
    """An inverted index of hashed ``size``-word n-grams (``runs``). ``bounds`` groups ``item`` and ``start`` by n-gram."""

    size: int
    runs: pd.Index
    bounds: np.ndarray
    item: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray, size: int) -> _NgramIndex:
        """Build the index, keeping only the first occurrence of each n-gram in each item."""
        ngrams, item_indices, starts = _runs(hashes, offsets, size)
        order = np.argsort(ngrams, kind="stable")
        postings = order[
            np.union1d(run_offsets(ngrams[order]), run_offsets(item_indices[order]))[
                :-1
            ]
        ]
        posting_offsets = run_offsets(ngrams[postings])
        return cls(
            size,
            pd.Index(ngrams[postings][posting_offsets[:-1]]),
            posting_offsets,
            item_indices[postings],
            starts[postings],
        )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and estimated item start in the text for shared n-grams."""
        ngrams, text_indices, starts = _runs(hashes, offsets, self.size)
        ngram_ids = self.runs.get_indexer(ngrams)
        hits = np.flatnonzero(ngram_ids >= 0)
        posting_starts = self.bounds[ngram_ids[hits]]
        counts = self.bounds[ngram_ids[hits] + 1] - posting_starts
        for batch in iter_segment_slices(
            sizes_to_offsets(counts), _NGRAM_MATCH_BATCH_SIZE
        ):
            queries = np.repeat(hits[batch], counts[batch])
            postings = concat_ranges(posting_starts[batch], counts[batch])
            item_starts = starts[queries] - self.start[postings]
            yield from dict.fromkeys(
                zip(
                    text_indices[queries].tolist(),
                    self.item[postings].tolist(),
                    item_starts.tolist(),
                )
            )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A search index over one shard of the benchmark.

    ``quotes`` is the exact n-gram index. ``targets`` holds the latent passage vectors, scaled so that a similarity
    equal to the threshold scores 1.
    """

    criteria: MatchCriteria
    space: LatentSpace
    items: list[_BenchmarkItem]
    quotes: _NgramIndex
    passages: Passages
    weights: np.ndarray
    min_cosines: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(
        cls, items_df: DataFrame, idf: np.ndarray, criteria: MatchCriteria
    ) -> _BenchmarkIndex:
        table = items_df.distinct().toArrow()
        texts, answer_texts = (
            table[name].combine_chunks().cast(pa.string())
            for name in ("text", "answer")
        )
        words = Words.normalised(texts)
        answer_words = Words.normalised(answer_texts)
        hashes_by_item = (
            np.split(tokens.hashes(), tokens.bounds[1:-1])
            for tokens in (words, answer_words)
        )
        items = [
            _BenchmarkItem.of(
                item_id,
                question,
                answer if len(answer) else question[-criteria.closing_words :],
            )
            for item_id, question, answer in zip(
                table["item_id"].to_pylist(), *hashes_by_item
            )
        ]
        passages = Passages.cut(words, words.hashes())
        rank = int(
            np.clip(
                len(passages.text) // criteria.passages_per_dimension, *criteria.ranks
            )
        )
        space = fit_latent_space(items_df.select("text"), idf, rank)
        embeddings = space.project(passages)
        min_cosines = criteria.min_cosine * np.sqrt(passages.size / PASSAGE_WORDS)
        # Normalise similarity to a passage's low-rank approximation by the passage's own similarity to it.
        targets = embeddings.T / np.maximum(
            min_cosines * (embeddings**2).sum(axis=1), 1e-12
        )
        ngram_index = _NgramIndex.of(
            words.hashes(), words.bounds, criteria.quoted_words
        )
        weights = passages.tf_idf(idf)
        return cls(
            criteria,
            space,
            items,
            ngram_index,
            passages,
            weights,
            min_cosines,
            targets.astype(np.float32),
        )

    def search(self, text: str) -> Column:
        return map_texts(self._search, text, _LEAKS_SPARK_TYPE)

    def _search(self, texts: pa.Array) -> pa.Array:
        words = Words.normalised(texts)
        hashes = words.hashes()
        best_matches = {}
        ngram_hits = self.quotes.candidates(hashes, words.bounds)
        cosine_hits = self._candidates(Passages.cut(words, hashes))
        for text_index, item_index, start in chain(ngram_hits, cosine_hits):
            if best_matches.get((text_index, item_index)) != (1.0, True):
                document = hashes[
                    words.bounds[text_index] : words.bounds[text_index + 1]
                ]
                if match := self.items[item_index].check(
                    document, start, self.criteria
                ):
                    best_matches[text_index, item_index] = max(
                        best_matches.get((text_index, item_index), ()), match
                    )
        leaks = [[] for _ in range(len(texts))]
        for (text_index, item_index), match in best_matches.items():
            leaks[text_index].append((self.items[item_index].item_id, *match))
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and estimated item start in the text for each pair of similar passages."""
        batch_size = max(_SCORE_BATCH_SIZE // max(*self.targets.shape, 1), 1)
        for batch_start in range(0, len(passages.text), batch_size):
            batch = passages[batch_start : batch_start + batch_size]
            pairs = np.flatnonzero(
                self.space.project(batch) @ self.targets >= self.criteria.latent_share
            )
            for pair_batch in np.array_split(
                pairs, len(pairs) * PASSAGE_WORDS**2 // _SCORE_BATCH_SIZE + 1
            ):
                query, target = np.divmod(pair_batch, self.targets.shape[1])
                pair, query_pos, target_pos = np.nonzero(
                    batch.terms[query][:, :, None]
                    == self.passages.terms[target][:, None, :]
                )
                products = (
                    batch[query].tf_idf(self.space.idf)[pair, query_pos]
                    * self.weights[target[pair], target_pos]
                )
                is_similar = (
                    np.bincount(pair, products, len(pair_batch))
                    >= self.min_cosines[target]
                )
                query = query[is_similar]
                target = target[is_similar]
                item_starts = batch.start[query] - self.passages.start[target]
                yield from zip(
                    batch.text[query].tolist(),
                    self.passages.text[target].tolist(),
                    item_starts.tolist(),
                )
