"""Score text quality with logistic regression on hashed word n-grams.

The features are unigrams and bigrams of both words and word shapes (``Word,`` becomes ``Aa,``).
Shapes generalise to words and languages missing from the training data. The model is trained with
FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Each task
trains on one slice of the examples, and Spark averages the slices' states after each round.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import apply_text_udf
from factorpanel.llm.words import (
    iter_chunks,
    classify_bytes,
    hash_ngrams,
    run_start_mask,
    split_chunk,
    offsets_to_row_ids,
    hash_spans,
    mix64,
    split_words,
    count_values_across_parts,
    to_utf8,
)

THRESHOLD = 0.3
HASH_BITS = 18
NGRAM_SIZES = (1, 2)
# Bytes of text per training task. The features take about ten times as much memory.
SLICE_BYTES = 8 << 20

_INTERCEPT_INDEX = 1 << HASH_BITS
# Maps each byte to its word shape class. Non-ASCII bytes count as lowercase letters.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[128:] = ord("a")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


class FtrlConfig(NamedTuple):
    """FTRL learning rate ``alpha / (beta + sqrt(n))``, regularisation and iteration counts."""

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    rounds: int = 2
    passes_per_round: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class QualityModel(NamedTuple):
    """A sparse model: hashed feature indices and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _iter_feature_indices(texts: pa.Array, overlap: int) -> Iterator[np.ndarray]:
    """Yield packed (row, feature) indices, skipping n-grams within the first ``overlap`` words."""
    words, (data, _) = split_words(texts), to_utf8(texts)
    classes = classify_bytes(data, _BYTE_SHAPE_TABLE)
    run_starts = run_start_mask(classes)
    run_starts[words.starts] = True
    run_starts = np.flatnonzero(run_starts)
    bounds = np.searchsorted(run_starts, words.starts), np.searchsorted(
        run_starts, words.ends
    )
    shapes = hash_spans(mix64(classes[run_starts]), *bounds)
    # A word that repeats the previous word gets a dedicated shape.
    shapes[
        ~(
            run_start_mask(words.codes)
            | run_start_mask(offsets_to_row_ids(words.offsets))
        )
    ] = 1

    for hashes in (words.hashes(), shapes):
        for n in NGRAM_SIZES:
            ngrams, offsets = hash_ngrams(hashes, words.offsets, n)
            indices = offsets_to_row_ids(offsets) << HASH_BITS | (
                ngrams >> 64 - HASH_BITS
            ).view(np.int64)
            yield indices[max(overlap - n + 1, 0) :]


def vectorise_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in COO format (rows, features, values), ordered by row.

    Each value is the square root of the feature's relative frequency in its text, so text length
    does not bias the score.
    """
    piece_indices = (
        np.concatenate([*_iter_feature_indices(*piece)])
        for piece in split_chunk(texts, max(NGRAM_SIZES))
    )
    indices, counts = count_values_across_parts(piece_indices)
    rows = indices >> HASH_BITS
    features = indices & (_INTERCEPT_INDEX - 1)
    return rows, features, np.sqrt(counts / np.bincount(rows, counts)[rows])


def _train_slice(examples: pa.Table, state: np.ndarray, ftrl: FtrlConfig) -> pa.Table:
    """Train on one slice starting from ``state``, and return the per-feature state deltas."""
    examples, vectors = examples.sort_by("digest"), []
    for _, texts in iter_chunks(examples["text"].combine_chunks()):
        rows, features, values = vectorise_ngrams(texts)
        splits = np.searchsorted(rows, np.arange(1, len(texts)))
        for row_features, row_values in zip(
            np.split(features, splits), np.split(values, splits), strict=True
        ):
            vectors.append(
                (np.append(row_features, _INTERCEPT_INDEX), np.append(row_values, 1.0))
            )

    z, n = state.copy()
    labelled = list(zip(vectors, examples["label"].to_pylist(), strict=True))
    for (features, values), label in labelled * ftrl.passes_per_round:
        z_old, n_old = z[features], n[features]
        weights = ftrl.weights(z_old, n_old)
        gradient = (_sigmoid(np.sum(weights * values)) - label) * values
        n[features] = n_new = n_old + gradient**2
        z[features] = (
            z_old + gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / ftrl.alpha * weights
        )
    updated = np.flatnonzero(n > state[1])
    deltas = {"z": (z - state[0])[updated], "n": (n - state[1])[updated]}
    return pa.table({"feature": updated, **deltas})


def _run_training_round(
    examples: DataFrame, state: Broadcast, ftrl: FtrlConfig
) -> pa.Table:
    """Train every slice for one round and sum the deltas into at most one row per feature."""
    delta_schema = "feature long, z double, n double"
    return (
        examples.groupBy("slice")
        .applyInArrow(
            lambda table: _train_slice(table, state.value, ftrl), delta_schema
        )
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )


def train_quality(
    examples: DataFrame, ftrl: FtrlConfig = FtrlConfig(), slice_bytes: int = SLICE_BYTES
) -> QualityModel:
    """Fit the model to ``examples`` (``text, label``) from :func:`sample_training_examples`.

    Slice assignment and example order depend on the text hashes, not on the partitioning. With no
    examples, the model scores every text 0.5.
    """
    total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_slices = math.ceil(total_bytes / slice_bytes)
    digest = F.xxhash64("text")
    sliced = examples.withColumns(
        {"digest": digest, "slice": F.pmod(digest, F.lit(n_slices))}
    )
    state = np.zeros((2, _INTERCEPT_INDEX + 1))
    for _ in range(ftrl.rounds):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
        features, z, n = (
            column.to_numpy()
            for column in _run_training_round(sliced, broadcast_state, ftrl).columns
        )
        broadcast_state.unpersist()
        state[:, features] += np.stack([z, n]) / n_slices
    weights = ftrl.weights(*state).astype(np.float32)
    return QualityModel(np.flatnonzero(weights), weights[weights != 0])


def _score_texts(texts: pa.Array, weights: Broadcast) -> pa.Array:
    rows, features, values = vectorise_ngrams(texts)
    dot_products = np.bincount(rows, weights.value[features] * values, len(texts))
    return pa.array(_sigmoid(dot_products + weights.value[_INTERCEPT_INDEX]))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full text, without truncation or a shuffle. A null or
    empty text has no n-grams, so its score depends only on the intercept.
    """
    weights = np.zeros(_INTERCEPT_INDEX + 1)
    weights[model.features] = model.weights
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    score = apply_text_udf(
        partial(_score_texts, weights=broadcast_weights), "double", "text"
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
