"""Tests for near-duplicate detection with the Jaccard self-join."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from factorpanel.llm.crowds import split_oversized_groups
from factorpanel.llm.near_duplicates import drop_near_duplicates, jaccard_join
from factorpanel.llm.partenum import SignatureScheme
from factorpanel.llm.words import lengths_to_offsets
from tests.helpers import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    make_table,
    random_text,
)


def shingles(text: str) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
    )


def brute_force_near_duplicates(texts: list[str]) -> tuple[list[tuple], list[tuple]]:
    """Return each document's shingle count and connected component, and the similarity edges.

    Among documents with identical shingle sets, only the first appears in the edges.
    """
    sets = list(map(shingles, texts))
    component, edges = {n: {n} for n in range(len(sets))}, []
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            merged = component[a] | component[b]
            component |= dict.fromkeys(merged, merged)
            if (sets.index(left), sets.index(right)) == (a, b):
                edges.append((b, a, len(left & right) / len(left | right)))
    return [
        (n, len(shingle_set), min(component[n])) for n, shingle_set in enumerate(sets)
    ], edges


@pytest.fixture(scope="module")
def tangle() -> list[str]:
    """Return near-threshold variants, an edit chain, shared boilerplate, duplicates and short texts."""
    rng = Random(6)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 40)
    chain = [random_text(rng, 80)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    numbers = [str(n) for n in range(105)]
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(150)),
        *(f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(80)),
        *chain,
        *(" ".join(numbers[:length]) for length in (8, 9, 67, 84, 104)),
        *["a b", "A  b\n", "a b c", "É", "é", "", " "],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "scheme",
    [
        SignatureScheme(),
        SignatureScheme(5, 50, 4, 2),
        SignatureScheme(5, 95, 1, 0),
        SignatureScheme(5, 100, 2, 1),
    ],
)
def test_sets_at_similarity_threshold_share_enough_signatures(scheme):
    rng = np.random.default_rng(7)
    for union_size in [*range(1, 200), 1_000, 5_000]:
        hashes = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        # Evenly spaced differences are the worst case: they affect the most groups.
        differing = np.linspace(
            0, union_size - 1, union_size * (100 - scheme.percent) // 100
        ).astype(int)
        left_mask = rng.random(len(differing)) < rng.choice([0, 0.5])
        sets = [np.delete(hashes, differing[mask]) for mask in (left_mask, ~left_mask)]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        signatures, rows = scheme.signatures(
            np.concatenate(sets), lengths_to_offsets(sizes)
        )
        bands = scheme.bands(sizes)
        band = bands.numbers[2 * sizes.argmax()]
        min_matches = bands.quorums[bands.numbers == band]
        shared = np.intersect1d(signatures[rows == 0], signatures[rows == 1])
        assert len(min_matches) == 2 and min_matches.min() > 0
        assert np.sum(shared % 2 == band % 2) >= min_matches.max()


@pytest.mark.parametrize("block_shingles", [3_000, 1_000_000])
def test_components_match_brute_force(
    spark, without_broadcasts, tangle, block_shingles
):
    members, edges = brute_force_near_duplicates(tangle)
    result = jaccard_join(make_documents(spark, tangle), block_shingles=block_shingles)
    assert_same_rows(
        result.members.select("doc_id", "n_shingles", "component_id"), members
    )
    assert set(sorted_rows(result.links)) < set(edges)


def test_every_link_option_returns_all_edges(spark, tangle):
    result = jaccard_join(
        make_documents(spark, tangle), every_link=True, block_shingles=5_000
    )
    assert_same_rows(result.links, brute_force_near_duplicates(tangle)[1])


def test_large_near_duplicate_group_produces_few_edges(spark):
    original = random_text(Random(8), 200)
    docs = make_documents(spark, [f"{original} copy{n}" for n in range(3_000)])
    result = jaccard_join(docs, block_shingles=50_000)
    assert sorted_rows(result.members.groupBy("component_id").count()) == [(0, 3_000)]
    assert result.links.count() < 3 * 3_000


def test_templated_document_components_match_brute_force(spark, without_broadcasts):
    rng, texts = Random(22), []
    words = random_text(rng, 70).split()
    slots = range(5, 70, 12)
    for _ in range(700):
        # About one document in eight is a small edit of the previous one, and may also be truncated.
        for slot in slots if rng.randrange(8) else rng.sample(slots, rng.randint(1, 2)):
            words[slot] = f"value{rng.randrange(12)}"
        texts.append(" ".join(words[: rng.choice([70, 70, 70, 68, 62])]))
    members, edges = brute_force_near_duplicates(texts)
    assert len(edges) > 30
    result = jaccard_join(make_documents(spark, texts), block_shingles=2_500)
    assert_same_rows(
        result.members.select("doc_id", "n_shingles", "component_id"), members
    )


def test_oversized_template_group_splits_into_few_small_subgroups_per_document(spark):
    rng = Random(23)
    slot_values = [
        [1_000 * n + 10 * rng.randrange(20) for n in range(1, 9)] for _ in range(4_000)
    ]
    sets = [
        [*range(100), *(value + n for value in values for n in range(5))]
        for values in slot_values
    ]
    sets = make_table(spark, enumerate(sets), "doc_id long, shingles array<long>")
    oversized_group = sets.selectExpr(
        "doc_id", "140 AS weight", "doc_id AS component", "125 AS need"
    )
    subgroups = split_oversized_groups(
        sets, oversized_group, block_shingles=140 * 40
    ).toPandas()
    assert subgroups.alone.all() and subgroups.circle.value_counts().max() <= 40
    assert subgroups.doc_id.value_counts().max() <= 10


def test_deduplicates_edge_case_rows_to_one_per_group(odd_docs, no_docs):
    deduplicated = drop_near_duplicates(odd_docs).toArrow()
    assert deduplicated.column_names == odd_docs.columns and set(
        sorted_rows(deduplicated)
    ) < set(sorted_rows(odd_docs))
    assert_same_rows(
        deduplicated.select(["doc_id"]), zip([None, None, -9, 0, 1, 2, 3, 4, 6, 7])
    )
    assert drop_near_duplicates(no_docs).isEmpty()
