"""Toxicity detection with a convolutional text classifier (Kim, EMNLP 2014) and per-language thresholds.

Words are hashed to embeddings, filters of several widths are convolved over the whole text, and the max-pooled
activations feed a logistic output. One abusive line therefore counts as much in a book as in a comment.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pitlake.llm.arrays import sizes_to_offsets, concat_ranges
from pitlake.llm.text import Words, to_list_array, map_texts
from pitlake.llm.training import bounded_sample, train_in_shards
from pitlake.storage.scratch import intermediates, materialize, save_with_metrics

DEFAULT_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_BROADCAST_LABELS = 500_000

_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_DIMENSIONS = 8
_SPAN = max(_WIDTHS)
_FILTERS = len(_WIDTHS) * _FILTERS_PER_WIDTH
# All filters are padded to the maximum width; this mask selects the weights that each one uses.
_FILTER_MASK = (
    np.arange(_SPAN * _DIMENSIONS)
    < _DIMENSIONS * np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
)
_STRIPE_WORDS = 1 << 14
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityClassifier:
    """A CNN text classifier. Words hash to 2 ** 32 buckets, and only those in ``buckets`` have non-zero embeddings."""

    buckets: pd.Index
    parameters: np.ndarray

    def layers(self) -> tuple[np.ndarray, ...]:
        """Return views of the filters, filter biases, output weights, output bias and embeddings."""
        sizes = [_FILTER_MASK.size, _FILTERS, _FILTERS, 1]
        filters, biases, weights, bias, embeddings = np.split(
            self.parameters, np.cumsum(sizes)
        )
        return (
            filters.reshape(_FILTER_MASK.shape),
            biases,
            weights,
            bias,
            embeddings.reshape(-1, _DIMENSIONS),
        )

    def padded_rows(self, buckets: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Return each text's embedding row indices, zero-padded on both sides to fit the widest filter."""
        offsets = sizes_to_offsets(counts + 2 * (_SPAN - 1))
        rows = np.zeros(offsets[-1], np.int32)
        rows[concat_ranges(offsets[:-1] + _SPAN - 1, counts)] = (
            self.buckets.get_indexer(buckets) + 1
        )
        return np.split(rows, offsets[1:-1])

    def score(self, text: str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null text is scored as an empty string."""
        # Keep the score non-nullable, or filtering on it would make Spark rerun inference for the null check.
        return coalesce(map_texts(self._score, text, "double"), lit(0.0))

    def _score(self, texts: pa.Array) -> pa.Array:
        filters, biases, weights, bias, embeddings = self.layers()
        words = Words.normalised(texts)
        padded = self.padded_rows(words.hashes().astype(np.int32), words.counts)
        pooled = np.array(
            [_conv_max_pool(filters, embeddings, rows)[0] for rows in padded], float
        )
        return pa.array(_sigmoid(np.maximum(pooled + biases, 0) @ weights + bias))


def train_classifier(
    examples: DataFrame, text: str = "text", label: str = "toxic", epochs: int = 5
) -> ToxicityClassifier:
    """Train a classifier on a sample of labelled texts. Rows with a null label are ignored.

    Examples are deduplicated by label and word sequence, and all remaining ones are used for training.
    Every bucket that occurs in two or more examples gets an embedding, with no cap on vocabulary size; an embedding
    seen in only one example would just memorise it. Without toxic examples, all scores are close to zero.
    """
    rows = examples.where(col(label).isNotNull()).select(
        map_texts(_hash_words, text, "array<int>").alias("buckets"),
        (col(label).cast("int") > 0).alias("toxic"),
    )
    with intermediates(examples.sparkSession) as save:
        rows = rows.distinct().withColumn("lot", xxhash64("buckets", "toxic"))
        rows, (total_count, toxic_count) = save_with_metrics(
            rows, "count(*)", "count_if(toxic)", save=save
        )
        occurrences = rows.select(
            explode(array_distinct("buckets")).alias("bucket"), "toxic"
        ).groupBy("bucket")
        counts = occurrences.agg(
            count("*").alias("texts"), count_if("toxic").alias("toxic")
        ).where("texts > 1")
        vocabulary = counts.orderBy(desc("texts"), "bucket").toArrow()
        model = _init_classifier(vocabulary, (toxic_count + 0.1) / (total_count + 10))
        train_step = partial(_train_batch, model.buckets, epochs)
        return replace(
            model,
            parameters=train_in_shards(rows, model.parameters, train_step, epochs),
        )


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD, min_toxic: int = 10
) -> DataFrame:
    """Find each language's ``threshold`` that minimises errors on rows of ``lang``, ``score`` and ``toxic``.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to ``default``. Languages with fewer than
    ``min_toxic`` rows in either class are omitted.
    """
    cutoffs = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))).alias("cut")
    histogram = scored.groupBy(
        "lang", "toxic", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    ).count()
    candidates = histogram.select("*", cutoffs).groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    )
    metrics = candidates.agg(
        expr("sum(if((step >= cut) != toxic, count, 0))").alias("errors"),
        expr("least(sum(if(toxic, count, 0)), sum(if(toxic, 0, count)))").alias(
            "evidence"
        ),
    )
    sort_key = struct("errors", F.abs(col("threshold") - default), "threshold")
    best_threshold = min_by("threshold", sort_key).alias("threshold")
    return (
        metrics.where(col("evidence") >= min_toxic).groupBy("lang").agg(best_threshold)
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_broadcast_labels: int = MAX_BROADCAST_LABELS,
    id_column: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Train on ``labels``, which has an id column and ``toxic``, and classify every document.

    Returns each input ``row`` as a struct, with its ``score``, the ``threshold`` of its language and whether it is
    ``rejected``. The model is trained on at most ``max_training_rows`` labelled ids and at most four fifths of them;
    the rest are held out to calibrate the thresholds. Scores depend only on the text.

    Null text is scored as an empty string, and a null or rare language gets ``DEFAULT_THRESHOLD``. Labels with a null
    id or value are ignored, and an id with conflicting labels counts as toxic. Documents are not deduplicated.

    The corpus is neither copied nor shuffled. Up to ``max_broadcast_labels`` labelled ids are broadcast, so that
    calibration scores only their texts. Above that limit, all texts are scored before the join, which yields the same
    thresholds.
    """
    language = col(lang).cast("string").alias("lang")
    with intermediates(docs.sparkSession) as save:
        targets = labels.select(
            col(id_column).alias("id"), (col("toxic").cast("int") > 0).alias("toxic")
        ).dropna()
        targets = targets.groupBy("id").agg(F.max("toxic").alias("toxic"))
        targets, (label_count,) = save_with_metrics(targets, "count(*)", save=save)
        is_eligible = pmod(xxhash64("id"), lit(5)) != 0
        is_training = is_eligible & bounded_sample(
            targets.where(is_eligible), "id", max_training_rows
        )
        texts = docs.select(
            col(id_column).alias("id"), language, col(text).alias("text")
        )
        model = train_classifier(
            texts.join(broadcast(targets.where(is_training)), "id")
        )
        score = model.score().alias("score")
        holdout = targets.where(~is_training)
        if label_count <= max_broadcast_labels:
            scored_holdout = texts.join(broadcast(holdout), "id").select(
                "lang", score, "toxic"
            )
        else:
            scored_holdout = texts.select("id", "lang", score).join(holdout, "id")
        thresholds = materialize(calibrate_thresholds(scored_holdout))
    scored = docs.select(
        language, struct("*").alias("row"), model.score(text).alias("score")
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scored.join(thresholds, "lang", "left").select(
        "row",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    """Return the hash buckets of each text's words."""
    words = Words.normalised(texts)
    return to_list_array(words.hashes().astype(np.int32), words.bounds)


def _init_classifier(
    vocab: pa.Table, base_rate: float, prior_count: int = 10
) -> ToxicityClassifier:
    """Initialise one embedding dimension from each bucket's smoothed log-odds ratio, and upweight it in every filter.

    Max pooling passes a gradient to only a few words of a text, so with random initialisation the model would rarely
    find the abusive ones among hundreds.
    """
    model = ToxicityClassifier(
        pd.Index(vocab["bucket"].to_numpy()),
        np.zeros(
            _FILTER_MASK.size + 2 * _FILTERS + 1 + (len(vocab) + 1) * _DIMENSIONS,
            np.float32,
        ),
    )
    filters, biases, weights, bias, embeddings = model.layers()
    toxic_rate = (vocab["toxic"].to_numpy() + prior_count * base_rate) / (
        vocab["texts"].to_numpy() + prior_count
    )
    bias[:] = np.log(base_rate / (1 - base_rate))
    embeddings[1:, 0] = np.maximum(np.log(toxic_rate / (1 - toxic_rate)) - bias, 0)
    filters[:] = np.random.default_rng(0).normal(0, 0.1, filters.shape)
    filters[:, ::_DIMENSIONS] += 0.5
    filters *= _FILTER_MASK
    biases[:], weights[:] = -0.5, 0.2
    return model


def _conv_max_pool(
    filters: np.ndarray, embeddings: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convolve and max-pool, returning each filter's maximum activation and its position. Long texts are chunked."""
    pooled = np.full(_FILTERS, -np.inf, np.float32)
    argmax = np.zeros(_FILTERS, np.int64)
    for start in range(0, len(rows) - _SPAN + 1, _STRIPE_WORDS):
        chunk = embeddings.take(rows[start : start + _STRIPE_WORDS + _SPAN - 1], axis=0)
        windows = np.ndarray(
            (len(chunk) - _SPAN + 1, _SPAN * _DIMENSIONS),
            np.float32,
            chunk,
            0,
            chunk.strides,
        )
        activations = filters @ windows.copy().T
        positions = activations.argmax(axis=1)
        chunk_max = activations[np.arange(_FILTERS), positions]
        argmax = np.where(chunk_max > pooled, positions + start, argmax)
        pooled = np.maximum(chunk_max, pooled)
    return pooled, argmax


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _train_batch(
    buckets: pd.Index,
    epochs: int,
    parameters: np.ndarray,
    batch: pa.RecordBatch,
    epoch: int,
) -> None:
    """Update ``parameters`` in place by SGD on the log loss. Weight decay shrinks uninformative embeddings."""
    model = ToxicityClassifier(buckets, parameters)
    filters, biases, weights, bias, embeddings = model.layers()
    learning_rate = 0.02 * (1 - epoch / epochs)
    texts = model.padded_rows(
        batch["buckets"].flatten().to_numpy(),
        batch["buckets"].value_lengths().to_numpy(),
    )
    for step, (rows, is_toxic) in enumerate(zip(texts, batch["toxic"].to_pylist()), 1):
        pooled, argmax = _conv_max_pool(filters, embeddings, rows)
        hidden = np.maximum(pooled + biases, 0)
        output_grad = learning_rate * (_sigmoid(hidden @ weights + bias) - is_toxic)
        hidden_grad = (output_grad * weights * (hidden > 0))[:, None]
        window_rows = rows[argmax[:, None] + np.arange(_SPAN)].ravel()
        inputs = embeddings[window_rows].reshape(filters.shape)
        np.subtract.at(
            embeddings,
            window_rows,
            10 * (hidden_grad * filters).reshape(-1, _DIMENSIONS),
        )
        embeddings[0] = 0
        filters -= hidden_grad * inputs * _FILTER_MASK
        biases -= hidden_grad[:, 0]
        weights -= output_grad * hidden
        bias -= output_grad
        if step % 200 == 0:
            embeddings *= 1 - learning_rate / 2
