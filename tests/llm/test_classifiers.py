"""Tests for the toxicity and quality classifiers."""

import math
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorpanel.llm import toxicity
from factorpanel.llm.examples import held_out, sample_training_examples
from factorpanel.llm.quality_model import (
    HASH_BITS,
    FtrlConfig,
    vectorise_ngrams,
    score_quality,
    train_quality,
)
from factorpanel.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import sorted_rows
from tests.llm.corpora import (
    assert_only_adds_columns,
    make_documents,
    make_table,
    random_text,
    random_word,
)

# Synthetic insults and text corruptions.
INSULTS = ["grobnik", "snarfle", "blixworm", "yuckster"]
TEXT_CORRUPTIONS = [
    lambda word: f"{word} |",
    lambda word: f"{word.upper()}!!",
    lambda word: " ".join([word] * 4),
]


def make_labels(spark, labels):
    return make_table(spark, labels, "doc_id long, label int")


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def make_poisoned_labels(spark, labels: list[int]):
    """Build a labels table with the held-out labels flipped to expose leakage into training."""
    return make_labels(
        spark, [(n, label ^ is_held_out(n)) for n, label in enumerate(labels)]
    )


@pytest.fixture(scope="module")
def rude(spark):
    rng = Random(9)
    labels = [int(rng.random() < 0.2) for _ in range(500)]
    sentences = [f"\nKa lo {rng.choice(INSULTS) * label} mi!\n" for label in labels]
    texts = [
        random_text(rng, 60) + sentence + random_text(rng, rng.randint(1, 99))
        for sentence in sentences
    ]
    docs = make_documents(spark, texts)
    return (
        docs,
        labels,
        train_toxicity(
            sample_training_examples(docs, make_poisoned_labels(spark, labels), "label")
        ),
    )


def test_training_sample_is_capped_and_excludes_held_out_rows(spark):
    docs = make_documents(spark, map(str, range(200)))
    labels = make_labels(
        spark, [*((n, n % 2) for n in range(150)), (None, 1), (150, None), (151, 7)]
    )
    eligible = {(str(n), n % 2) for n in range(150) if not is_held_out(n)}
    assert (
        set(sorted_rows(sample_training_examples(docs, labels.union(labels), "label")))
        == eligible
    )
    sample = sorted_rows(
        sample_training_examples(docs, labels, "label", max_examples=20)
    )
    assert len(sample) == 20 and set(sample) < eligible
    assert (
        sorted_rows(sample_training_examples(docs.repartition(7), labels, "label", 20))
        == sample
    )


def test_detects_toxic_documents_and_offending_sentences(rude):
    docs, labels, model = rude
    for row in score_toxicity(docs.filter(held_out()), model).collect():
        assert row.predicted == labels[row.doc_id] == len(row.offending)
        assert all(flagged.sentence.split()[2] in INSULTS for flagged in row.offending)


def test_document_score_is_noisy_or_of_sentences_at_any_position(spark, rude):
    model = rude[2]
    long_text = random_text(Random(10), 300_000)
    texts = [long_text, f"{long_text} GROBNIK.", "Snarfle! Ka lo. Yuckster!"]
    clean, toxic_ending, two_insults = sorted(
        score_toxicity(make_documents(spark, texts), model).collect()
    )
    assert (clean.predicted, toxic_ending.predicted) == (0, 1)
    assert [flagged.position for flagged in two_insults.offending] == [0, 2]
    clean_prob = (1 - model.leak) * np.prod(
        [1 - flagged.score for flagged in two_insults.offending]
    )
    assert 1 - two_insults.score == pytest.approx(clean_prob, rel=1e-4)


def reference_features(text: str) -> list[list[tuple]]:
    """Return the features of each line, assuming one sentence of plain words per line."""
    lengths = (None, *toxicity.STEM_LENGTHS)
    return [
        [(n, word[:n]) for word in line.split() for n in lengths]
        for line in text.split("\n")
    ]


def reference_score(text: str, cues: Counter, leak: float) -> float:
    clean_probs = [
        1 / (1 + sum(cues[f] for f in sentence) ** 2)
        for sentence in reference_features(text)
    ]
    return 1 - (1 - leak) * math.prod(clean_probs)


def test_toxicity_training_and_scores_match_reference_noisy_or(spark):
    rng, passes = Random(18), 4
    texts = [
        "\n".join(" ".join(random_word(rng) for _ in "abc") for _ in "ab")
        for _ in range(300)
    ]
    labels = [
        int(("kalo" in text or "pu\n" in text) != (rng.random() < 0.05))
        for text in texts
    ]
    leak, doc_freq, toxic_freq = np.mean(labels), Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        features = set().union(*reference_features(text))
        doc_freq.update(features)
        toxic_freq.update(features if label else ())

    def prune(weights: dict) -> Counter:
        return Counter(
            {
                f: weight
                for f, weight in weights.items()
                if weight >= toxicity.MIN_FEATURE_WEIGHT
            }
        )

    weights = prune(
        {
            f: (max(toxic_freq[f] - doc_freq[f] * leak, 0) / (doc_freq[f] + 3)) ** 2
            for f in doc_freq
        }
    )
    for _ in range(passes):
        denominators = Counter(
            {f: toxicity.PENALTY * math.sqrt(doc_freq[f]) for f in weights}
        )
        numerators, leak_count = Counter(), 0.5
        for text, label in zip(texts, labels, strict=True):
            score = reference_score(text, weights, leak)
            leak_count += label * leak / score
            for sentence in reference_features(text):
                total = sum(weights[f] for f in sentence)
                for f in sentence:
                    denominators[f] += 2 * total / (1 + total**2)
                    numerators[f] += 2 * total / (1 + total**2) * label / score
        weights = prune(
            {f: weights[f] * numerators[f] / denominators[f] for f in weights}
        )
        leak = leak_count / (len(texts) + 1)

    model = train_toxicity(
        make_table(spark, zip(texts, labels), "text string, label int"), passes
    )
    assert len(weights) > 5 and sorted(model.strengths) == pytest.approx(
        sorted(weights.values())
    )
    scores = (
        score_toxicity(make_documents(spark, texts), model)
        .select("text", "score")
        .collect()
    )
    assert dict(scores) == pytest.approx(
        {text: reference_score(text, weights, leak) for text in texts}
    )


def test_learns_a_thousand_distinct_insults(spark):
    rng = Random(19)
    # Synthetic insults, each appearing in about four training examples.
    insults = [
        "".join(rng.choices("bcdfghjkqwxyaeiou", k=rng.randint(6, 9)))
        for _ in range(1_000)
    ]
    labels = [int(rng.random() < 0.2) for _ in range(24_000)]
    texts = [
        f"{random_text(rng, 20)} Ka {rng.choice(insults) * label} mi."
        for label in labels
    ]
    docs = make_documents(spark, texts)
    model = train_toxicity(
        sample_training_examples(docs, make_poisoned_labels(spark, labels), "label")
    )
    scored = score_toxicity(docs.filter(held_out()), model).select(
        "doc_id", "predicted"
    )
    confusion = Counter(
        (labels[doc_id], predicted) for doc_id, predicted in scored.collect()
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0]
        and confusion[0, 1] < 0.002 * confusion[0, 0]
    )


@pytest.mark.parametrize("slice_bytes", [100_000, 10**9])
def test_quality_model_separates_corrupted_from_clean_text(spark, slice_bytes):
    rng = Random(11)
    labels = [int(rng.random() < 0.8) for _ in range(600)]
    texts = [random_text(rng, rng.randint(20, 150)) for _ in labels]
    corrupted = [
        " ".join(map(rng.choice(TEXT_CORRUPTIONS), text.split())) for text in texts
    ]
    docs = make_documents(
        spark, [pair[label] for *pair, label in zip(corrupted, texts, labels)]
    )
    examples = sample_training_examples(
        docs, make_poisoned_labels(spark, labels), "label"
    )
    scored = score_quality(
        docs.filter(held_out()), train_quality(examples, slice_bytes=slice_bytes)
    )
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in scored.collect()])
        > 0.98
    )


def test_first_ftrl_update_matches_closed_form(spark):
    text = "a a a a a a b"
    ftrl = FtrlConfig(alpha=2, beta=1, l1=0.15, l2=3, rounds=1, passes_per_round=1)
    model = train_quality(
        make_table(spark, [(text, 1)], "text string, label int"), ftrl
    )
    _, features, values = vectorise_ngrams(pa.array([text]))
    gradients = 0.5 * values
    exceeds_l1 = gradients > 0.15
    assert np.sum(values**2) == pytest.approx(1) and 0 < exceeds_l1.sum() < len(values)
    assert list(model.features[:-1]) == list(features[exceeds_l1])
    assert model.weights[:-1] == pytest.approx(
        ((gradients - 0.15) / ((1 + gradients) / 2 + 3))[exceeds_l1]
    )


@pytest.mark.parametrize("slices", [1, 3])
def test_weights_match_reference_ftrl_averaged_over_partitions(spark, slices):
    rng = Random(20)
    ftrl = FtrlConfig(rounds=2, passes_per_round=2)
    rows = [(f"{random_text(rng, 12):<150}", rng.randrange(2)) for _ in range(60)]
    examples = make_table(spark, rows, "text string, label int")
    ordered = sorted(examples.select(F.xxhash64("text"), "text", "label").collect())

    def compute_weight(z: float, n: float) -> float:
        thresholded = math.copysign(max(abs(z) - ftrl.l1, 0), z)
        return -thresholded / ((ftrl.beta + math.sqrt(n)) / ftrl.alpha + ftrl.l2)

    def train_partition(state: dict, partition: list) -> dict:
        for _, text, label in partition * ftrl.passes_per_round:
            vector = dict(zip(*vectorise_ngrams(pa.array([text]))[1:])) | {
                1 << HASH_BITS: 1.0
            }
            weights = {
                feature: compute_weight(*state.get(feature, (0, 0)))
                for feature in vector
            }
            error = (
                1 / (1 + math.exp(-sum(weights[f] * x for f, x in vector.items())))
                - label
            )
            for feature, value in vector.items():
                (z, n), gradient = state.get(feature, (0, 0)), error * value
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / ftrl.alpha
                state[feature] = (
                    z + gradient - sigma * weights[feature],
                    n + gradient**2,
                )
        return state

    state, partitions = {}, [
        [row for row in ordered if row[0] % slices == n] for n in range(slices)
    ]
    for _ in range(ftrl.rounds):
        local_states = [
            train_partition(dict(state), partition) for partition in partitions
        ]
        state = {
            f: np.mean([local.get(f, (0, 0)) for local in local_states], 0)
            for f in set().union(*local_states)
        }
    model = train_quality(examples, ftrl, slice_bytes=60 * 150 // slices)
    expected = {
        feature: compute_weight(*z_n)
        for feature, z_n in state.items()
        if compute_weight(*z_n)
    }
    assert dict(zip(*model)) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("labels", [[], [1] * 8, [0, 1] * 4])
def test_training_and_scoring_handle_edge_case_rows(spark, odd_docs, no_docs, labels):
    examples = sample_training_examples(
        odd_docs, make_labels(spark, enumerate(labels)), "label"
    )
    for model, score_fn, extra_columns in [
        (train_toxicity(examples), score_toxicity, ["offending"]),
        (train_quality(examples), score_quality, []),
    ]:
        scored = score_fn(odd_docs, model)
        assert_only_adds_columns(scored, odd_docs, "score", "predicted", *extra_columns)
        assert all(0 <= value <= 1 for (value,) in sorted_rows(scored.select("score")))
        assert score_fn(no_docs, model).isEmpty()
        assert score_fn(make_documents(spark, [None]), model).first().score is not None


def test_drop_toxic_leaves_non_toxic_rows_unchanged(odd_docs, rude):
    assert_only_adds_columns(drop_toxic(odd_docs, rude[2]), odd_docs)
