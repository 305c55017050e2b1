"""Tests for importance resampling and its CRC-based feature hashing."""

import math
import re
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from factorpanel.llm import words
from factorpanel.llm.prefix_crc import compute_prefix_crcs, compute_substring_crcs
from factorpanel.llm.resampling import (
    SamplingConfig,
    FeatureConfig,
    bucket_counts,
    rank_by_importance,
    resample,
)
from tests.helpers import sorted_rows
from tests.llm.corpora import assert_only_adds_columns, make_documents, random_text

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_buckets(text: str | None, features: FeatureConfig) -> list[int]:
    tokens = reference_words(text)
    spans = [
        (start, n)
        for n in range(1, features.longest + 1)
        for start in range(len(tokens) - n + 1)
    ]
    return [
        crc32(b" ".join(tokens[start : start + n])) % features.buckets
        for start, n in spans
    ]


def reference_sample(
    rows: list[tuple], targets: list, features: FeatureConfig, sampling: SamplingConfig
) -> list[tuple]:
    doc_buckets = [reference_buckets(text, features) for _, text, *_ in rows]
    corpus_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text, features)
    )
    totals = (
        corpus_counts.total() + features.buckets,
        target_counts.total() + features.buckets,
    )
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log((target_counts[bucket] + 1) * totals[0] / ((n + 1) * totals[1]))
        )
        for bucket, n in corpus_counts.items()
    }
    results, candidates = [], []
    for (doc_id, text, *_), buckets in zip(rows, doc_buckets, strict=True):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(sha256(f"{sampling.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(buckets), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(reference_words(text)) >= sampling.min_words:
            candidates.append(results[-1])
    candidates.sort(key=lambda result: (-result[3], result[0]))
    for rank, result in enumerate(
        candidates[: sampling.percent * len(candidates) // 100], 1
    ):
        result[-1] = rank
    return sorted_rows(results)


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 1_200_000])
def test_substring_crcs_match_zlib(size):
    rng = np.random.default_rng(size)
    data = rng.integers(0, 256, size, np.uint8)
    starts = np.append(rng.integers(0, size + 1, 300), 0)
    ends = np.minimum(
        starts + np.append(2 ** rng.uniform(-1, 21, 300), size).astype(int), size
    )
    expected = [crc32(data[start:end]) for start, end in zip(starts, ends, strict=True)]
    assert (
        compute_substring_crcs(compute_prefix_crcs(data), starts, ends).tolist()
        == expected
    )


@pytest.mark.parametrize("longest", [1, 4])
def test_chunking_does_not_change_features(monkeypatch, longest):
    monkeypatch.setattr(words, "CHUNK_BYTES", 64)
    text = f"--- {random_text(Random(1), 300)} {'x' * 500} É_é{' ' * 200}A-b {random_text(Random(2), 50)}"
    features = FeatureConfig(longest, 997)
    [result] = bucket_counts(pa.array([text]), features).to_pylist()
    assert dict(zip(result["buckets"], result["counts"])) == Counter(
        reference_buckets(text, features)
    )
    assert result["n_words"] == len(reference_words(text))


@pytest.mark.parametrize("features", [FeatureConfig(), FeatureConfig(3, 50)])
def test_ranking_matches_reference_including_ties(spark, without_broadcasts, features):
    rng = Random(3)
    sampling = SamplingConfig(percent=35, min_words=5, seed=7)
    texts = [random_text(rng, rng.randint(1, 30)).title() for _ in range(500)] + [
        "a b c d e"
    ] * 1_500
    targets = [*texts[:20], "A, b; c: d e", None]
    expected = reference_sample(list(enumerate(texts)), targets, features, sampling)
    ranked = rank_by_importance(
        make_documents(spark, texts), make_documents(spark, targets), features, sampling
    )
    assert sorted_rows(ranked.select(RESULT_COLUMNS)) == expected
    scores = [score for *_, score, rank in expected if rank]
    assert len(set(scores)) < len(scores)


def test_sample_favors_documents_similar_to_target(spark):
    rng = Random(4)
    texts = [
        random_text(rng, 40).replace(" ", "x " if n % 5 else " ") for n in range(400)
    ]
    target = make_documents(spark, [random_text(rng, 2_000) for _ in range(20)])
    sampled_ids = [
        doc_id for doc_id, _ in resample(make_documents(spark, texts), target).collect()
    ]
    assert (
        len(sampled_ids) == 40 and sum(doc_id % 5 == 0 for doc_id in sampled_ids) > 16
    )


@pytest.mark.parametrize("targets", [[], [None, "ka lo mi"]])
def test_handles_edge_case_rows(spark, odd_docs, odd_rows, no_docs, targets):
    target = make_documents(spark, targets)
    sampling = SamplingConfig(percent=70)
    ranked = rank_by_importance(odd_docs, target, draw=sampling)
    assert sorted_rows(ranked.select(RESULT_COLUMNS)) == reference_sample(
        odd_rows, targets, FeatureConfig(), sampling
    )
    full_sample = resample(
        odd_docs, target, draw=SamplingConfig(percent=100, min_words=0)
    )
    assert_only_adds_columns(full_sample, odd_docs.filter("doc_id IS NOT NULL"))
    assert rank_by_importance(no_docs, target).isEmpty()
