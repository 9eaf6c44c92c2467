"""Latent semantic indexing of passages: hashed TF-IDF vectors and their distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlake.llm.arrays import segment_ids, hash_to_bucket, concat_ranges
from pitlake.llm.text import Words, iter_chunks
from pitlake.llm.training import sum_over_tasks

PASSAGE_WORDS = 32
NUM_TERMS = 1 << 18
_PADDING_TERM = NUM_TERMS
_STRIDE = PASSAGE_WORDS // 2
_CACHED_PASSAGES = 32


@dataclass(frozen=True)
class Passages:
    """Sliding windows of words that cover each text with 50% overlap.

    Each has a ``text`` index, a ``start`` offset within that text and a ``size``. A row of ``terms`` holds the
    window's hashed words, sorted and padded with a zero-weight term.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    terms: np.ndarray

    @classmethod
    def cut(cls, words: Words, hashes: np.ndarray) -> Passages:
        """Split texts into passages. The last is aligned to the text's end, so only short texts give short passages."""
        last_start = np.maximum(words.counts - PASSAGE_WORDS, 0)
        passage_counts = (-(-last_start // _STRIDE) + 1) * (words.counts > 0)
        text_ids = segment_ids(passage_counts)
        start = np.minimum(
            concat_ranges(0, passage_counts) * _STRIDE, last_start[text_ids]
        )
        size = np.minimum(words.counts, PASSAGE_WORDS)[text_ids]
        padded = np.append(
            hash_to_bucket(hashes, NUM_TERMS), np.full(PASSAGE_WORDS, _PADDING_TERM)
        ).astype(np.int32)
        terms = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[
            words.bounds[text_ids] + start
        ]
        terms[np.arange(PASSAGE_WORDS) >= size[:, None]] = _PADDING_TERM
        terms.sort(axis=1)
        return cls(text_ids, start, size, terms)

    def __getitem__(self, rows: slice | np.ndarray) -> Passages:
        return Passages(
            self.text[rows], self.start[rows], self.size[rows], self.terms[rows]
        )

    def term_counts(self) -> np.ndarray:
        """Return per-passage term frequencies, stored at each term's first position with zeros elsewhere."""
        is_first = np.ones(self.terms.shape, bool)
        np.not_equal(self.terms[:, 1:], self.terms[:, :-1], out=is_first[:, 1:])
        run_starts = np.flatnonzero(is_first)
        counts = np.zeros(self.terms.shape, np.float32)
        counts.ravel()[run_starts] = np.diff(run_starts, append=counts.size)
        return counts

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return L2-normalised TF-IDF weights for ``terms``. Square-root TF keeps repeated terms from dominating."""
        weights = np.sqrt(self.term_counts()) * idf.take(self.terms)
        return weights / np.sqrt(np.einsum("pw,pw->p", weights, weights))[:, None]


@dataclass(frozen=True)
class LatentSpace:
    """Maps term ``t`` to the vector ``basis[slots[t]]``. Row 0 is the zero vector, for out-of-vocabulary terms."""

    idf: np.ndarray
    slots: np.ndarray
    basis: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's normalised TF-IDF vector into the latent space."""
        weights = passages.tf_idf(self.idf)[:, None, :]
        rows = self.slots.take(passages.terms)
        projections = np.empty((len(rows), 1, self.basis.shape[1]), np.float32)
        for start in range(0, len(rows), _CACHED_PASSAGES):
            chunk = slice(start, start + _CACHED_PASSAGES)
            np.matmul(
                weights[chunk],
                self.basis.take(rows[chunk], axis=0),
                out=projections[chunk],
            )
        return projections[:, 0]


def count_passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages in the ``text`` column that contain each term. The last element is the total passage count."""
    return sum_over_tasks(texts, _accumulate_passage_frequencies, (NUM_TERMS + 1,))


def compute_idf(frequencies: np.ndarray) -> np.ndarray:
    """Return smoothed IDF weights, with zero weight for the padding term."""
    return np.append(
        np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1, 0
    ).astype(np.float32)


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    oversampling: int = 16,
    power_iterations: int = 1,
) -> LatentSpace:
    """Compute the leading right singular vectors of the TF-IDF matrix ``A`` of all passages in ``texts``.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). ``A`` stays distributed: each step sums the
    per-task partial results for ``A' A Q``, whose size depends on the vocabulary and the rank, not the passage count.
    """
    vocabulary = np.flatnonzero(count_passage_frequencies(texts)[:-1])
    slots = np.zeros(NUM_TERMS + 1, np.int32)
    slots[vocabulary] = np.arange(1, len(vocabulary) + 1)
    shape = (len(vocabulary) + 1, min(rank + oversampling, len(vocabulary) + 1))
    product = np.random.default_rng(0).standard_normal(shape)
    for _ in range(power_iterations + 2):
        product[0] = 0
        space = LatentSpace(idf, slots, np.linalg.qr(product)[0].astype(np.float32))
        product = sum_over_tasks(texts, partial(_accumulate_gram_product, space), shape)
    eigenvalues, eigenvectors = np.linalg.eigh(space.basis.T @ product)
    top_eigenvectors = eigenvectors[:, eigenvalues > 1e-6][:, ::-1][:, :rank]
    return replace(
        space, basis=np.ascontiguousarray(space.basis @ top_eigenvectors, np.float32)
    )


def _iter_passages(batch: pa.RecordBatch) -> Iterator[Passages]:
    texts = batch["text"].cast(pa.string())
    for chunk in iter_chunks(texts):
        words = Words.normalised(texts[chunk])
        yield Passages.cut(words, words.hashes())


def _accumulate_passage_frequencies(
    frequencies: np.ndarray, batch: pa.RecordBatch
) -> None:
    for passages in _iter_passages(batch):
        terms = passages.terms
        is_first = terms != _PADDING_TERM
        is_first[:, 1:] &= terms[:, 1:] != terms[:, :-1]
        np.add.at(frequencies, terms[is_first], 1.0)
        frequencies[-1] += len(terms)


def _accumulate_gram_product(
    space: LatentSpace, product: np.ndarray, batch: pa.RecordBatch
) -> None:
    for passages in _iter_passages(batch):
        projections = space.project(passages)
        weights = passages.tf_idf(space.idf)
        rows = space.slots[passages.terms].ravel()
        for axis, coordinates in enumerate(projections.T):
            product[:, axis] += np.bincount(
                rows, (weights * coordinates[:, None]).ravel(), len(product)
            )
