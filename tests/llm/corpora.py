"""Generate synthetic texts and document tables."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from factorpanel.runtime import create_small_dataframe, stage_as_parquet
from tests.helpers import sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi ne su ta ri vo de pu za fe".split()


def random_word(rng: Random) -> str:
    """Generate a word of one to four syllables."""
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def random_text(rng: Random, num_words: int) -> str:
    """Generate ``num_words`` random words, split into sentences and lines."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    return (
        "".join(random_word(rng) + separator for separator in separators).rstrip(
            " ,.\n"
        )
        + "."
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with up to ``num_replacements`` words replaced at random."""
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = random_word(rng)
    return " ".join(words)


def make_table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, backed by a few Parquet files."""
    return stage_as_parquet(create_small_dataframe(spark, rows, schema).repartition(3))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return make_table(spark, enumerate(texts), "doc_id long, text string")


def assert_only_adds_columns(
    result: DataFrame, docs: DataFrame, *added_cols: str
) -> None:
    """Assert that ``result`` adds ``added_cols`` to ``docs`` and leaves the rest unchanged."""
    assert sorted(result.columns) == sorted({*docs.columns, *added_cols})
    other_cols = [name for name in docs.columns if name not in added_cols]
    assert sorted_rows(result.toArrow().select(other_cols)) == sorted_rows(
        docs.toArrow().select(other_cols)
    )
