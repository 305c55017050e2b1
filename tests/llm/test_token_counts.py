"""Tests for counting tokens with a compiled transducer."""

import os
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorpanel.llm import jobs, token_counts, transducer
from factorpanel.llm.token_counts import (
    count_tokens,
    count_tokens_per_text,
    prefix_scan,
    build_state_maps,
)
from factorpanel.llm.transducer import START_STATE, Transducer, read_tokenizer
from tests.helpers import read_input_table, get_physical_plan, sorted_rows
from tests.llm.corpora import assert_only_adds_columns, make_documents

TEXT_FRAGMENTS = [
    *"a e l r s t v d m S 'll 'r ' '' ! . - 7 ½ İ Σ ß é 漢 字 ᄀ ᅡ ᆨ 🙂 ha ing the </w> <|".split(),
    *" \n\x00\x1c\x85\u00a0\u200b\u0301\u0323\u0338",
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module")
def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)


@pytest.fixture(scope="module")
def machine(path) -> Transducer:
    return Transducer(**read_tokenizer(path))


@pytest.fixture(scope="module")
def encoded_lengths(path):
    encode = Tokenizer.from_file(path).encode_batch_fast
    return lambda texts: list(map(len, encode(texts, add_special_tokens=False)))


@pytest.fixture(scope="module")
def assert_counted(machine, encoded_lengths):
    def assert_counts_match(texts: list[str]) -> None:
        assert count_tokens_per_text(
            pa.array(texts), machine
        ).to_pylist() == encoded_lengths(texts)

    return assert_counts_match


def test_counts_match_tokenizer_for_contractions_marks_and_special_tokens(
    assert_counted,
):
    rng = Random(1)
    assert_counted(
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(90)))
            for _ in range(3_000)
        ]
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(max_size=150), min_size=1))
def test_counts_match_tokenizer_for_arbitrary_text(assert_counted, texts):
    assert_counted(texts)


def test_counts_match_tokenizer_across_unicode_range(assert_counted):
    code_points = [
        code for code in range(0, sys.maxunicode, 89) if not 0xD800 <= code < 0xE000
    ]
    assert_counted(
        [f"a{chr(code)}b!{chr(code) * 2}?" for code in [*range(0x600), *code_points]]
    )


def test_counts_match_tokenizer_for_concatenated_vocabulary_tokens(
    path, assert_counted
):
    rng = Random(2)
    tokens = sorted(Tokenizer.from_file(path).get_vocab())
    ascii_tokens = [token.removesuffix("</w>") for token in tokens if token.isascii()]
    assert_counted(
        ["".join(rng.choices(ascii_tokens, k=rng.randint(1, 30))) for _ in range(1_500)]
    )


def test_counts_text_without_spaces_across_windows_and_transition_table_resets(
    assert_counted, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_AT_ONCE", 100)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    fragments = ["a", "ha", "!", "'", "'s", "_", "漢字", "🙂", "12"]
    assert_counted(
        [prefix + fragment * 5_003 for fragment in fragments for prefix in ("", "b")]
    )


def test_prefix_scan_matches_sequential_pass(machine):
    text = "x" + "o" * 200 + " we'll see " + "." * 88
    chunks = np.array([*map(ord, text)]).reshape(-1, 4)
    state, emitted = np.array([START_STATE]), []
    for symbol in chunks.reshape(-1, 1):
        state, count = machine.step(state, symbol)
        emitted.append(count[0])
    state_maps = build_state_maps(machine, chunks, START_STATE)
    cumulative_counts, final_state = prefix_scan(state_maps, START_STATE)
    assert len(state_maps.entries) > 2 * len(chunks)
    assert (list(cumulative_counts), final_state) == (
        list(np.cumsum(emitted)[3::4]),
        state[0],
    )


def test_rejects_unsupported_tokenizer(path):
    with pytest.raises(ValueError, match="cannot compile"):
        read_tokenizer(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))


def test_job_counts_sample_tokens_without_shuffle(spark, sample_dir, encoded_lengths):
    ids, texts = (
        read_input_table(sample_dir, "documents")
        .select(["doc_id", "text"])
        .to_pydict()
        .values()
    )
    counts = encoded_lengths(texts)
    expected = zip(
        ids, [len(text.encode()) for text in texts], counts, [n > 2_048 for n in counts]
    )
    result = jobs.token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert sorted_rows(result) == sorted_rows(expected)


def test_handles_edge_case_rows(spark, path, odd_docs, no_docs, encoded_lengths):
    result = count_tokens(odd_docs.withColumnRenamed("tokens", "n_tokens"), path)
    assert_only_adds_columns(
        result, odd_docs.drop("tokens"), "n_bytes", "n_tokens", "over_limit"
    )
    texts, sizes, counts = zip(
        *sorted_rows(result.select("text", "n_bytes", "n_tokens").fillna(""))
    )
    assert list(counts) == encoded_lengths(list(texts))
    assert list(sizes) == [len(text.encode()) for text in texts]
    assert count_tokens(no_docs, path).isEmpty()
    boundary_result = count_tokens(
        make_documents(spark, ["a b", "a b c"]), path, limit=2
    )
    assert sorted_rows(boundary_result.select("n_tokens", "over_limit")) == [
        (2, False),
        (3, True),
    ]
