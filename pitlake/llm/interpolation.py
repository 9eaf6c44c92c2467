"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform estimate and the maximum-likelihood estimate of each order. The
weights depend on the frequency of the token's context. They are learned by expectation-maximisation on a held-out
(deleted) split of the training texts, whose tokens are predicted from the counts of the retained split. The final
estimates use the counts of both splits.

No n-gram is pruned and the counts are never collected to the driver: they are aggregated in hash buckets, and each
block looks up only its own n-grams. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from pitlake.llm.arrays import (
    sizes_to_offsets,
    run_offsets,
    hash_to_bucket,
    concat_ranges,
    window_hashes,
)
from pitlake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, unpack_arrays, wrap
from pitlake.llm.text import Words, sanitize_text
from pitlake.storage.scratch import shuffle_cleanup, save_with_metrics

_RETAINED, _DELETED, _ONLY_SCORED = range(3)
# Arbitrary sentinel hashes for the start-of-text padding and the end-of-text token.
_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# A context's frequency class is the bit length of its count.
_FREQUENCY_CLASSES = 64
# Held-out tokens are pooled when all their normalised estimates agree within a factor of two, down to 2 ** -8.
_SHARE_CLASSES = 9

_REQUEST_SCHEMA = (
    "bucket long, block long, part long, texts long, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "bucket long, block long, part long, texts long, tokens long, types long, total binary, retained binary"


@dataclass(frozen=True)
class ScoringResult:
    """The scored documents, and the learned ``weights[longest seen context, frequency class, order]``."""

    rows: DataFrame
    weights: np.ndarray


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    smoothing: float = 0.1,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> ScoringResult:
    """Train on the rows where ``training`` is true, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Each input row produces its
    integer id, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the
    text's log10 probability), ``perplexity``, and ``base_score`` from a unigram model with additive ``smoothing``.

    Other columns are ignored. A null or empty text is a single end token, a null ``training`` is false, duplicate rows
    are each counted, and ids, including nulls, are passed through. Without training rows every score is 0; without
    held-out rows the weights are uniform. Duplicate training texts are always assigned to the same split.
    """
    if not 1 <= order <= 5:
        raise ValueError("the order must lie between 1 and 5")
    is_held_out = pmod(xxhash64(sanitize_text(text)), lit(deleted_one_in)) == 0
    split = when(training, when(is_held_out, _DELETED).otherwise(_RETAINED)).otherwise(
        _ONLY_SCORED
    )
    blocks = BlockedCorpus.store(docs, id_column, text, block_bytes, split)
    responses, total, retained = _count(blocks, order)

    share_columns = [f"share_{length}" for length in range(order + 1)]
    schema = ", ".join(
        [
            "pool long",
            "bucket long",
            "tokens long",
            *(f"{name} double" for name in share_columns),
        ]
    )
    held_out = responses.filter(col("part") == _DELETED)
    pools = blocks.only(_DELETED).meet(
        held_out, partial(_pool_tokens, retained), schema
    )
    weights = _learn_weights(
        pools.groupBy("pool", "bucket")
        .sum("tokens", *share_columns)
        .drop("pool")
        .toArrow(),
        order,
    )

    schema = "id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"
    rows = blocks.meet(
        responses.drop("retained"), partial(_score, total, weights, smoothing), schema
    ).withColumns(
        {
            "train_tokens": lit(total.tokens).cast("long"),
            "perplexity": expr("pow(10, -score / n_tokens)"),
        }
    )
    return ScoringResult(
        rows.withColumnRenamed("id", id_column),
        weights.reshape(order, _FREQUENCY_CLASSES, order + 1),
    )


class _Tokens:
    """The token hashes of a block, with padding before each text."""

    def __init__(self, block: Block, order: int) -> None:
        words = Words.between_spaces(pc.ascii_lower(block.texts))
        padded_offsets = sizes_to_offsets(words.counts + order)
        self._hashes = np.full(padded_offsets[-1], _BEGIN)
        self._hashes[concat_ranges(padded_offsets[:-1] + order - 1, words.counts)] = (
            words.hashes()
        )
        self._hashes[padded_offsets[1:] - 1] = _END
        self._positions = concat_ranges(
            padded_offsets[:-1] + order - 1, words.counts + 1
        )
        self.bounds = sizes_to_offsets(words.counts + 1)

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        return window_hashes(self._hashes, self._positions - (length - 1), length)


@dataclass(frozen=True)
class _Counts:
    """Metadata for one set of n-gram counts: the response column that holds them, and corpus totals."""

    column: str
    order: int
    texts: int
    tokens: int
    types: int

    def estimates(
        self, tokens: _Tokens, answers: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's unigram count, context frequency bucket and estimates by order (uniform first)."""
        estimates = np.full((self.order + 1, tokens.bounds[-1]), 1 / (self.types + 1))
        context_counts = np.full(tokens.bounds[-1], self.tokens)
        buckets = np.zeros(len(context_counts), np.int64)
        for length in range(1, self.order + 1):
            responses = answers.filter(pc.equal(answers["length"], length)).sort_by(
                "bucket"
            )
            counts = _decode_varints(responses[self.column])[
                np.unique(tokens.ngrams(length), return_inverse=True)[1]
            ]
            if length == 1:
                unigram_counts = counts
            estimates[length] = counts / np.maximum(context_counts, 1)
            np.copyto(
                buckets,
                (length - 1) * _FREQUENCY_CLASSES + np.frexp(context_counts)[1],
                where=context_counts > 0,
            )
            # Each n-gram is the context of the next token; the start-of-text context occurs once per text.
            context_counts = np.roll(counts, 1)
            context_counts[tokens.bounds[:-1]] = self.texts
        return unigram_counts, buckets, estimates


def _count(blocks: BlockedCorpus, order: int) -> tuple[DataFrame, _Counts, _Counts]:
    """Return every block's n-gram count responses, plus totals for all training data and for the retained split."""
    predicates = (f"part != {_ONLY_SCORED}", f"part = {_RETAINED}")
    metrics = [
        f"sum(if({predicate}, {name}, 0))"
        for predicate in predicates
        for name in ("texts", "tokens")
    ]
    responses_by_order = []
    with shuffle_cleanup(blocks.rows.sparkSession):
        for length in range(order, 0, -1):
            requests = blocks.map(
                partial(_build_count_requests, length, blocks.buckets), _REQUEST_SCHEMA
            )
            responses = requests.groupBy("bucket").applyInArrow(
                _sum_counts, _RESPONSE_SCHEMA
            )
            responses, totals = save_with_metrics(responses, *metrics, "sum(types)")
            responses_by_order.append(
                responses.select(
                    "bucket",
                    "block",
                    "part",
                    "total",
                    "retained",
                    lit(length).alias("length"),
                )
            )
    num_texts, num_tokens, retained_texts, retained_tokens, vocab_size = (
        value or 0 for value in totals
    )
    return (
        reduce(DataFrame.union, responses_by_order),
        _Counts("total", order, num_texts, num_tokens, vocab_size),
        _Counts("retained", order, retained_texts, retained_tokens, vocab_size),
    )


def _build_count_requests(length: int, buckets: int, block: Block) -> pa.Table:
    keys, counts = np.unique(_Tokens(block, length).ngrams(length), return_counts=True)
    bucket_ids = hash_to_bucket(keys, buckets)
    offsets = run_offsets(bucket_ids)
    request_ids = np.arange(len(offsets) - 1)
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "block": np.full_like(request_ids, block.number),
            "part": np.full_like(request_ids, block.part),
            "texts": np.where(request_ids == 0, len(block.texts), 0),
            "keys": wrap(keys, offsets),
            "counts": _encode_varints(counts, offsets),
        }
    )


def _sum_counts(requests: pa.Table) -> pa.Table:
    """Return aggregated counts for each request, in its key order. Only held-out blocks get the retained counts."""
    keys, offsets = unpack_arrays(requests["keys"], np.uint64)
    counts = _decode_varints(requests["counts"])
    sizes = np.diff(offsets)
    splits = requests["part"].to_numpy()
    ngram_ids = np.unique(keys, return_inverse=True)[1]
    key_splits = np.repeat(splits.astype(np.int8), sizes)
    total = np.bincount(ngram_ids, counts * (key_splits != _ONLY_SCORED)).astype(
        np.int64
    )
    retained = np.bincount(ngram_ids, counts * (key_splits == _RETAINED)).astype(
        np.int64
    )
    return pa.table(
        {name: requests[name] for name in ("bucket", "block", "part", "texts")}
        | {
            "tokens": np.add.reduceat(counts, offsets[:-1]),
            "types": np.where(offsets[:-1] == 0, np.count_nonzero(total), 0),
            "total": _encode_varints(total[ngram_ids], offsets),
            "retained": _encode_varints(
                retained[ngram_ids[key_splits == _DELETED]],
                sizes_to_offsets(sizes * (splits == _DELETED)),
            ),
        }
    )


def _encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode counts, as most are small: seven bits per byte, top bit set on all but each count's first byte."""
    multibyte = np.flatnonzero(counts > 127)
    num_extra_bytes = (np.frexp(counts[multibyte])[1] - 1) // 7
    count_ids = np.repeat(multibyte, num_extra_bytes)
    continuation_bytes = (
        counts[count_ids] >> 7 * concat_ranges(1, num_extra_bytes) | 128
    ).astype(np.uint8)
    data = np.insert((counts & 127).astype(np.uint8), count_ids + 1, continuation_bytes)
    return wrap(data, offsets + np.searchsorted(count_ids, offsets))


def _decode_varints(payloads: pa.ChunkedArray) -> np.ndarray:
    data = unpack_arrays(payloads, np.uint8)[0]
    counts = data[data < 128].astype(np.int64)
    continuations = np.flatnonzero(data >= 128)
    count_ids = continuations - np.arange(len(continuations)) - 1
    np.add.at(
        counts,
        count_ids,
        (data[continuations] & 127).astype(np.int64)
        << 7 * concat_ranges(1, np.diff(run_offsets(count_ids))),
    )
    return counts


def _pool_tokens(retained: _Counts, block: Block, answers: pa.Table) -> pa.Table:
    """Aggregate held-out tokens into a bounded number of pools by quantising their normalised estimates."""
    _, buckets, shares = retained.estimates(_Tokens(block, retained.order), answers)
    shares /= shares.sum(axis=0)
    keys = buckets
    for share in shares:
        keys = (
            keys * _SHARE_CLASSES
            - np.frexp(np.clip(share, 2.0**-_SHARE_CLASSES, 0.5))[1]
        )
    pools, pool_indices, token_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    sums = {
        f"share_{length}": np.bincount(pool_indices, share)
        for length, share in enumerate(shares)
    }
    return pa.table(
        {
            "pool": pools,
            "bucket": pools // _SHARE_CLASSES ** len(shares),
            "tokens": token_counts,
        }
        | sums
    )


def _learn_weights(
    pools: pa.Table, order: int, tolerance: float = 1e-6, max_iterations: int = 300
) -> np.ndarray:
    """Fit weights per bucket by expectation-maximisation. A pseudocount of 1 keeps usable orders' weights positive."""
    bucket_ids, token_counts, *shares = (column.to_numpy() for column in pools.columns)
    shares = np.column_stack(shares)
    context_length, frequency_class = np.divmod(
        np.arange(order * _FREQUENCY_CLASSES), _FREQUENCY_CLASSES
    )
    usable = np.arange(order + 1) <= (context_length + (frequency_class > 0))[:, None]
    weights = usable / usable.sum(axis=1, keepdims=True)
    for _ in range(max_iterations):
        posteriors = weights[bucket_ids] * shares
        posteriors *= (token_counts / posteriors.sum(axis=1))[:, None]
        expected = usable + np.column_stack(
            [np.bincount(bucket_ids, column, len(usable)) for column in posteriors.T]
        )
        previous_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    return weights


def _score(
    total: _Counts,
    weights: np.ndarray,
    smoothing: float,
    block: Block,
    answers: pa.Table,
) -> pa.Table:
    tokens = _Tokens(block, total.order)
    unigram_counts, buckets, estimates = total.estimates(tokens, answers)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    baseline_probs = (unigram_counts + smoothing) / (
        total.tokens + smoothing * (total.types + 1)
    )
    text_starts = tokens.bounds[:-1]
    return pa.table(
        {
            "id": block.ids,
            "trained_on": np.full(len(text_starts), block.part != _ONLY_SCORED),
            "n_tokens": np.diff(tokens.bounds),
            "n_known": np.add.reduceat(unigram_counts > 0, text_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(baseline_probs), text_starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), text_starts),
        }
    )
