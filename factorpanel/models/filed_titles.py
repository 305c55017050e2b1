"""Map titles in company filings, in any language, to the provider's titles by matching amounts.

A filed title matches a provider title when both report the same amount for a company and period,
and no other title on either side has that amount. Each company with a match casts a vote for its
normalised title, so the mapping also applies to companies that the provider does not cover.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.names import words
from factorpanel.functions.numbers import is_finite
from factorpanel.operators.metrics import TITLE_KEY

# A normalised title is mapped only if more than this fraction of its votes agree.
MIN_AGREEMENT = 0.6
# Matching periods required for a company to vote, since a single match may be a coincidence.
MIN_PERIODS = 2
STOP_WORDS = ["and", "of", "the", "total"]

_AMOUNT_JOIN_KEY = ["ticker", "report_type", "period_end", "amount"]
_NORMALISED_TITLE_KEY = ["report_type", "wording"]
_NOTE_REFERENCE_PATTERN = r"(?i)\(notes? ?\d+\)"


def _get_unambiguous_titles(facts: DataFrame, output_col: str) -> DataFrame:
    """Return finite, non-zero amounts with exactly one title in a company's report and period."""
    return (
        facts.filter(is_finite("amount") & (F.col("amount") != 0))
        .groupBy(*_AMOUNT_JOIN_KEY, "fetched_at")
        .agg(F.min("title").alias(output_col), F.max("title").alias("other"))
        .filter(F.col(output_col) == F.col("other"))
        .drop("other")
    )


def normalise_title(title: Column | str) -> Column:
    """Tokenise ``title`` and strip stop words and plural "s"; keep it as is if nothing remains."""
    tokens = F.filter(
        words(title, r"[\p{L}\p{N}]+"), lambda word: ~word.isin(STOP_WORDS)
    )
    stemmed = F.regexp_replace(
        F.array_join(tokens, " "), r"(?<=\p{L}{2}[^s ])s(?= |\z)", ""
    )
    return F.coalesce(F.nullif(stemmed, F.lit("")), title)


def _with_normalised_title(titles: DataFrame) -> DataFrame:
    return titles.withColumn(
        "wording",
        normalise_title(F.regexp_replace("title", _NOTE_REFERENCE_PATTERN, "")),
    )


def match_titles_by_amount(
    filed_facts: DataFrame,
    provider_facts: DataFrame,
    min_agreement: float = MIN_AGREEMENT,
) -> DataFrame:
    """Map each title in ``filed_facts`` to its ``canonical_title`` from ``provider_facts``.

    The mapping is null if there are no votes or too few agree. ``tickers`` counts the companies
    using the title, ``votes`` those supporting its best match, and ``confidence`` is that match's
    share of all votes.
    """
    # Deduplicate to the latest provider title per join key to avoid join fan-out.
    provider_titles = _get_unambiguous_titles(provider_facts, "usual").groupBy(
        *_AMOUNT_JOIN_KEY
    )
    provider_titles = provider_titles.agg(
        F.max_by("usual", "fetched_at").alias("usual")
    )
    votes = (
        _get_unambiguous_titles(filed_facts, "title")
        .join(provider_titles, _AMOUNT_JOIN_KEY)
        .groupBy("ticker", *TITLE_KEY, "usual")
        .agg(F.count_distinct("period_end").alias("periods"))
        .filter(F.col("periods") >= MIN_PERIODS)
    )
    best_matches = (
        _with_normalised_title(votes)
        .groupBy(*_NORMALISED_TITLE_KEY, "usual")
        .agg(F.count_distinct("ticker").alias("votes"))
        .groupBy(*_NORMALISED_TITLE_KEY)
        .agg(
            F.max(F.struct("votes", "usual")).alias("best"),
            F.sum("votes").alias("all_votes"),
        )
    )
    confidence = F.col("best.votes") / F.col("all_votes")
    titles = filed_facts.groupBy(*TITLE_KEY).agg(
        F.count_distinct("ticker").alias("tickers")
    )
    return (
        _with_normalised_title(titles)
        .join(best_matches, _NORMALISED_TITLE_KEY, "left")
        .select(
            *TITLE_KEY,
            "tickers",
            F.when(confidence > min_agreement, F.col("best.usual")).alias(
                "canonical_title"
            ),
            F.zeroifnull("best.votes").alias("votes"),
            confidence.alias("confidence"),
        )
    )
