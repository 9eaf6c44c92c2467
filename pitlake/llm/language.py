"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., KDD 2013), whose elastic-net penalty leaves most of them at
exactly zero. Probabilities are then calibrated by temperature scaling on held-out examples (Guo et al., ICML 2017).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from pitlake.llm.arrays import segment_ids, run_offsets
from pitlake.llm.text import iter_chunks, map_texts, texts_to_bytes, sanitize_text
from pitlake.llm.training import bounded_sample, sum_over_tasks, train_in_shards
from pitlake.storage.scratch import materialized

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 20_000
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_BYTES = 1 << 17
_STRIPE_CHARACTERS = 1 << 19
# An odd number near 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(1 / 8, 8, 49)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate's scale and offset, and the L1 and L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve for the weights minimising the regularised loss, given summed adjusted and squared gradients."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier. ``weights`` has one row per ``active`` hash bucket and one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated logits for each text and language."""
        text_ids, buckets, values = _tf_idf(texts, self.idf)
        slots = np.full(_BUCKETS, -1, np.int32)
        slots[self.active] = np.arange(len(self.active))
        slots = slots[buckets]
        active_indices = np.flatnonzero(slots >= 0)
        text_ids, slots, values = (
            text_ids[active_indices],
            slots[active_indices],
            values[active_indices],
        )
        return np.column_stack(
            [
                np.bincount(text_ids, column[slots] * values, len(texts))
                for column in self.weights.T
            ]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability."""
        probs = np.exp(_log_softmax(self.margins(texts) / self.temperature))
        languages = pa.array(self.languages).take(probs.argmax(axis=1))
        can_predict = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), self.languages != (UNDETERMINED,)
        )
        columns = [
            pc.if_else(can_predict, languages, UNDETERMINED),
            pc.if_else(can_predict, probs.max(axis=1), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    epochs: int = 2,
    ftrl: FtrlParams = FtrlParams(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. If there are none, the model always predicts ``und``.

    Document frequencies are computed over all those rows. The weights and the temperature are fitted on a sample of
    at most ``max_training_rows`` distinct rows, a fifth of which is held out for calibration. Each language's text
    with the smallest hash is always added to the training set, so a rare language is not lost to sampling.
    """
    labelled = docs.select(
        sanitize_text(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    labelled = labelled.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").withColumn(
        "lot", xxhash64("text", "lang")
    )
    with materialized(labelled.select("lang", "lot").distinct()) as row_hashes:
        min_hashes = dict(
            row_hashes.groupBy("lang")
            .min("lot")
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        is_sampled = bounded_sample(row_hashes, "lot", max_training_rows)
    if len(min_hashes) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not min_hashes:
        return LanguageModel(
            (UNDETERMINED,),
            np.ones(_BUCKETS, np.float32),
            np.zeros(0, int),
            np.zeros((0, 1)),
        )

    frequencies = sum_over_tasks(
        labelled.select("text"), _accumulate_document_frequencies, (_BUCKETS + 1,)
    )
    idf = (np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1).astype(
        np.float32
    )
    has_min_hash = col("lot").isin(list(min_hashes.values()))
    label = (array_position(lit(list(min_hashes)), col("lang")) - 1).alias("label")
    with materialized(
        labelled.filter(is_sampled | has_min_hash)
        .select("text", label, "lot")
        .distinct()
    ) as examples:
        is_training = has_min_hash | (pmod(xxhash64("lot"), lit(5)) != 0)
        state = np.zeros(_BUCKETS * 2 * len(min_hashes), np.float32)
        state = train_in_shards(
            examples.filter(is_training),
            state,
            partial(_train_batch, ftrl, idf),
            epochs,
        )
        weights = ftrl.weights(*state.reshape(2, _BUCKETS, -1))
        active = np.flatnonzero(weights.any(axis=1))
        model = LanguageModel(tuple(min_hashes), idf, active, weights[active])
        losses = sum_over_tasks(
            examples.filter(~is_training),
            partial(_accumulate_losses, model),
            _TEMPERATURES.shape,
        )
    # A weak prior favours a temperature of 1 when there is little or no calibration data.
    return replace(
        model,
        temperature=float(
            _TEMPERATURES[np.argmin(losses + np.log(_TEMPERATURES) ** 2)]
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only each row's full text.

    A text that is null or has no letter gets ``und`` with score 0. Ties between languages are broken alphabetically.
    Every row is classified independently, including duplicates.
    """
    result = map_texts(
        model.predict, text, "lang_pred string, score double", _CHUNK_BYTES
    )
    return docs.withColumns({name: result[name] for name in ("lang_pred", "score")})


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, buckets and counts of hashed n-grams, sorted by text. Long texts are read in stripes."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    code_points = np.frombuffer(
        texts_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    key_type = np.uint32 if len(texts) << _BUCKET_BITS < 2**32 else np.uint64
    prefixes = (
        segment_ids(pc.utf8_length(padded).to_numpy()).astype(key_type) << _BUCKET_BITS
    )
    keys, counts = [], []
    for start in range(0, len(code_points), _STRIPE_CHARACTERS):
        span = slice(start, start + _STRIPE_CHARACTERS + _MAX_NGRAM_LENGTH - 1)
        stripe, prefix = code_points[span], prefixes[span]
        hashes = np.ones(_STRIPE_CHARACTERS, np.uint32)[: len(stripe)]
        stripe_keys = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes[: len(stripe) - offset] + stripe[offset:][: len(hashes)]
            ) * _HASH_FACTOR
            within_text = prefix[: len(hashes)] == prefix[offset:][: len(hashes)]
            stripe_keys.append(
                (prefix[: len(hashes)] | hashes >> 32 - _BUCKET_BITS)[within_text]
            )
        stripe_keys = np.sort(np.concatenate(stripe_keys))
        runs = run_offsets(stripe_keys)
        keys.append(stripe_keys[runs[:-1]].astype(np.int64))
        counts.append(np.diff(runs))
    if len(keys) > 1:
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        keys = [unique_keys]
        counts = [np.bincount(inverse, np.concatenate(counts))]
    return keys[0] >> _BUCKET_BITS, keys[0] & _BUCKETS - 1, counts[0]


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_count_ngrams``, but return log-scaled TF-IDF values, L2-normalised per text."""
    text_ids, buckets, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    return (
        text_ids,
        buckets,
        values / np.sqrt(np.bincount(text_ids, values**2)).astype(np.float32)[text_ids],
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def _accumulate_document_frequencies(
    frequencies: np.ndarray, batch: pa.RecordBatch
) -> None:
    texts = batch["text"].cast(pa.string())
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        np.add.at(frequencies, _count_ngrams(texts[chunk])[1], 1.0)
    frequencies[-1] += len(texts)


def _train_batch(
    ftrl: FtrlParams,
    idf: np.ndarray,
    state: np.ndarray,
    batch: pa.RecordBatch,
    _epoch: int,
) -> None:
    z, n = state.reshape(2, _BUCKETS, -1)
    texts = batch["text"].cast(pa.string())
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        text_ids, buckets, values = _tf_idf(texts[chunk], idf)
        offsets = run_offsets(text_ids)[1:-1]
        for rows, x, label in zip(
            np.split(buckets, offsets),
            np.split(values, offsets),
            batch["label"][chunk].to_pylist(),
        ):
            z_old, n_old = z[rows], n[rows]
            weights = ftrl.weights(z_old, n_old)
            error = np.exp(_log_softmax(x @ weights))
            error[label] -= 1
            gradient = x[:, None] * error
            n[rows] = n_new = n_old + gradient**2
            z[rows] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / ftrl.alpha * weights
            )


def _accumulate_losses(
    model: LanguageModel, losses: np.ndarray, batch: pa.RecordBatch
) -> None:
    texts = batch["text"].cast(pa.string())
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        logits = model.margins(texts[chunk])
        labels = batch["label"][chunk].to_numpy()
        for i, temperature in enumerate(_TEMPERATURES):
            losses[i] -= _log_softmax(logits / temperature)[
                np.arange(len(labels)), labels
            ].sum()
