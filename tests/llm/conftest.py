"""Shared fixtures providing small test corpora."""

from random import Random

import pytest

from factorpanel.llm import key_lists
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_table, random_text

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """score predicted shard slot epoch kept digest row key weight count first tokens goal
              cut whole budget domain _key _match _point _cell n_removed_lines a.b""".split()


@pytest.fixture
def without_broadcasts(as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(key_lists, "BROADCAST_KEYS", -1)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Edge cases: nulls in every column, blank and very long texts, duplicate texts, rows and IDs."""
    rng = Random(1)
    duplicate_text = random_text(rng, 60)
    long_text = random_text(rng, 250_000)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        duplicate_text,
        duplicate_text,
        long_text,
        "ÅÄÖ ß 漢字 \u00a0x\u2028y. 🙂",
    ]
    rows = [
        (doc_id, text, "en", "src1", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[4],
        (-9, random_text(rng, 40), None, None, None),
        (3, random_text(rng, 30), "de", "src2", 1),
        (None, random_text(rng, 50), "fr", "src3", 2),
        (None, None, None, None, None),
    ]


@pytest.fixture
def odd_docs(spark, odd_rows):
    """``odd_rows`` as a DataFrame, plus conflicting columns that each hold their own name."""
    schema = DOCUMENTS_SCHEMA + "".join(
        f", `{name}` string" for name in CONFLICTING_COLUMNS
    )
    return make_table(spark, [(*row, *CONFLICTING_COLUMNS) for row in odd_rows], schema)


@pytest.fixture
def no_docs(spark):
    return make_table(spark, [], DOCUMENTS_SCHEMA)
