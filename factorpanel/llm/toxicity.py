"""Detect toxic documents and their offending sentences, using only document-level labels.

This is multiple-instance learning with a noisy-or (Viola et al., "Multiple Instance Boosting for
Object Detection", 2005). The features are words and word prefixes, and the odds that a sentence is
toxic are the square of its summed feature weights. Weak features therefore contribute very little,
regardless of text length. A document is clean only if all its sentences are:
``score = 1 - (1 - leak) * product(1 - sentence score)``. The leak probability accounts for toxic
labels that no sentence explains.

Each bucket of the hashed feature space can hold one feature. In each pass, Spark sums the log-loss
gradient over the examples, expressed per feature as an expected term (from the model) minus an
observed term (from the labels). Each weight is then multiplied by the ratio of the two, so the
penalty quickly drives most weights to zero.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import apply_text_udf, struct_array
from factorpanel.llm.words import (
    TokenizedTexts,
    iter_chunks,
    distinct,
    lengths_to_offsets,
    split_chunk,
    offsets_to_row_ids,
    split_sentences,
    split_terms,
    hash_strings,
    tally,
)
from factorpanel.runtime import limit_batch_size, stage_as_parquet

THRESHOLD = 0.5
# Term prefixes of these lengths are also features, so the model generalises to unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# L1 penalty, scaled by the square root of a feature's document frequency. Below 1, a feature seen
# in a single document can still flag a text, if nothing else explains that document's label.
PENALTY = 0.7
PASSES = 10
# Number of feature hash buckets. Each bucket stores the full hash of its highest-weight feature,
# so a bucket collision never makes a clean word toxic.
HASH_TABLE_SIZE = 1 << 24
# Multiplicative updates never reach zero, so weights below this are set to zero.
MIN_FEATURE_WEIGHT = 1e-3


class ToxicityModel(NamedTuple):
    """Sorted feature hashes (``cues``), their weights (``strengths``) and the baseline score."""

    cues: np.ndarray
    strengths: np.ndarray
    leak: float


def _hash_term_features(terms: TokenizedTexts) -> np.ndarray:
    """Return the hashes of each vocabulary term and its prefixes, one row per term."""
    stems = [
        pc.utf8_slice_codeunits(terms.vocabulary, 0, length) for length in STEM_LENGTHS
    ]
    forms = enumerate([terms.vocabulary, *stems])
    return np.column_stack(
        [hash_strings(form).view(np.int64) ^ form_id for form_id, form in forms]
    )


def _iter_feature_matches(
    sentences: pa.Array, cues: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sentence index and the index into ``cues`` of every feature match, in chunks."""
    for rows, chunk in iter_chunks(sentences):
        for subchunk, _ in split_chunk(chunk):
            terms = split_terms(subchunk)
            features = _hash_term_features(terms)
            feature_ids = pc.index_in(
                pa.array(features.ravel()), pa.array(cues)
            ).fill_null(-1)
            feature_ids = feature_ids.to_numpy().reshape(features.shape)
            matched_terms = np.flatnonzero((feature_ids >= 0).any(axis=1)[terms.codes])
            feature_ids = feature_ids[terms.codes[matched_terms]]
            next_rows = np.searchsorted(
                terms.offsets, matched_terms[np.nonzero(feature_ids >= 0)[0]], "right"
            )
            yield rows.start + next_rows - 1, feature_ids[feature_ids >= 0]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            terms = split_terms(texts)
            n = np.int64(len(texts))
            features, codes = np.unique(_hash_term_features(terms), return_inverse=True)
            term_ids, term_rows = np.divmod(
                distinct(terms.codes * n + offsets_to_row_ids(terms.offsets)), n
            )
            codes, doc_rows = np.divmod(
                distinct((codes[term_ids] * n + term_rows[:, None]).ravel()), n
            )
            is_toxic = batch["label"][rows].to_numpy()[doc_rows] == 1
            counts = [
                np.bincount(ids, minlength=len(features))
                for ids in (codes, codes[is_toxic])
            ]
            yield pa.record_batch([features, *counts], ["feature", "n", "toxic"])


def _initialise_weights(examples: DataFrame, toxic_rate: float) -> pa.Table:
    """Return ``feature, strength, n``, with weights based on toxic counts above the base rate."""
    limit_batch_size(examples.sparkSession)
    doc_freq = F.sum("n")
    excess = F.greatest(F.sum("toxic") - doc_freq * toxic_rate, F.lit(0))
    initial_weights = (
        examples.mapInArrow(_count_features, "feature long, n long, toxic long")
        .groupBy("feature")
        .agg(((excess / (doc_freq + 3)) ** 2).alias("strength"), doc_freq.alias("n"))
        .filter(F.col("strength") >= MIN_FEATURE_WEIGHT)
        .groupBy(F.pmod("feature", F.lit(HASH_TABLE_SIZE)))
        .agg(F.max(F.struct("strength", "feature", "n")).alias("cue"))
    )
    return (
        initial_weights.select("cue.feature", "cue.strength", "cue.n")
        .toArrow()
        .sort_by("feature")
    )


def _extract_sentence_features(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    """Return each text's feature indices by sentence, omitting sentences with no features."""
    sentences, offsets = split_sentences(texts)
    sentence_ids, feature_ids = np.hstack(
        [np.empty((2, 0), int), *_iter_feature_matches(sentences, cues)]
    )
    matched_sentences, counts = tally(sentence_ids)
    instances = pa.LargeListArray.from_arrays(lengths_to_offsets(counts), feature_ids)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(matched_sentences, offsets), instances
    )


def _noisy_or(
    odds: np.ndarray, text_ids: np.ndarray, n_texts: int, leak: float
) -> np.ndarray:
    """Combine sentence odds into one score per text."""
    return 1 - (1 - leak) * np.exp(-np.bincount(text_ids, np.log1p(odds), n_texts))


def _compute_gradient_terms(
    batches: Iterator[pa.RecordBatch], strengths: np.ndarray, leak: float
) -> Iterator[pa.RecordBatch]:
    """Sum both gradient terms over a partition's bags, treating the leak as the last feature."""
    expected, observed = np.zeros((2, len(strengths) + 1))
    for batch in batches:
        instances, bag_ids = pc.list_flatten(batch["bag"]), pc.list_parent_indices(
            batch["bag"]
        )
        feature_ids, instance_ids = pc.list_flatten(instances), pc.list_parent_indices(
            instances
        )
        feature_ids, instance_ids, bag_ids = (
            ids.to_numpy() for ids in (feature_ids, instance_ids, bag_ids)
        )
        sums = np.bincount(instance_ids, strengths[feature_ids], len(instances))
        label_ratios = batch["label"].to_numpy() / _noisy_or(
            sums**2, bag_ids, len(batch), leak
        )
        derivatives = 2 * sums / (1 + sums**2)
        np.add.at(expected, feature_ids, derivatives[instance_ids])
        np.add.at(
            observed, feature_ids, (derivatives * label_ratios[bag_ids])[instance_ids]
        )
        expected[-1] += len(batch)
        observed[-1] += label_ratios.sum()
    active = np.flatnonzero(expected * np.append(strengths, 1))
    yield pa.record_batch(
        {"cue": active, "expected": expected[active], "observed": observed[active]}
    )


def train_toxicity(
    examples: DataFrame, passes: int = PASSES, penalty: float = PENALTY
) -> ToxicityModel:
    """Fit the model to ``examples`` (``text, label``) from :func:`sample_training_examples`.

    The examples stay on the executors; only aggregates are collected to the driver. Unless both
    classes are present, the result is an empty model that scores every text 0.
    """
    leak = examples.agg(F.avg("label")).first()[0]
    if leak in (None, 0, 1):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    initial_weights = _initialise_weights(examples, leak)
    features, weights, doc_freq = (
        column.to_numpy().copy() for column in initial_weights.columns
    )
    bag = apply_text_udf(
        partial(_extract_sentence_features, cues=features), "array<array<int>>", "text"
    )
    bags = stage_as_parquet(examples.select("label", bag.alias("bag")))
    penalties = penalty * np.sqrt(doc_freq)
    for _ in range(passes):
        schema = "cue long, expected double, observed double"
        partial_sums = bags.mapInArrow(
            partial(_compute_gradient_terms, strengths=weights, leak=leak), schema
        )
        sums = (
            partial_sums.groupBy("cue")
            .sum("expected", "observed")
            .toArrow()
            .sort_by("cue")
        )
        active, expected, observed = (column.to_numpy() for column in sums.columns)
        weights[active[:-1]] *= observed[:-1] / (expected[:-1] + penalties[active[:-1]])
        weights[weights < MIN_FEATURE_WEIGHT] = 0
        leak = float((leak * observed[-1] + 0.5) / (expected[-1] + 1))
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences, offsets = split_sentences(texts)
    sums = np.zeros(len(sentences))
    for sentence_ids, feature_ids in _iter_feature_matches(sentences, model.cues):
        np.add.at(sums, sentence_ids, model.strengths[feature_ids])
    odds, rows = sums**2, offsets_to_row_ids(offsets)
    scores = _noisy_or(odds, rows, len(texts), model.leak) * (np.diff(offsets) > 0)

    sentence_scores = odds / (1 + odds)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, rows, sentence_scores)
    is_candidate = (sentence_scores >= np.minimum(max_scores, threshold)[rows]) & (
        odds > 0
    )
    flagged = np.flatnonzero(is_candidate & (scores >= threshold)[rows])
    offending = struct_array(
        position=flagged - offsets[rows[flagged]],
        sentence=pc.ascii_trim_whitespace(sentences.take(flagged)),
        score=sentence_scores[flagged],
    )
    by_text = pa.LargeListArray.from_arrays(
        np.searchsorted(flagged, offsets), offending
    )
    return struct_array(score=scores, offending=by_text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` columns.

    For a toxic text, ``offending`` lists the ``position, sentence, score`` of the sentences that
    reach the threshold, or of the top-scoring ones if none does individually. Each row is scored
    independently on its full text, with no truncation or shuffle. Null or blank text scores 0.
    """
    result = apply_text_udf(
        partial(_score_texts, model=model, threshold=threshold),
        "score double, offending array<struct<position: int, sentence: string, score: double>>",
        F.make_valid_utf8("text"),
    )
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": (result["score"] >= threshold).cast("int"),
            "offending": result["offending"],
        }
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts are toxic, leaving the rest unchanged."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")
