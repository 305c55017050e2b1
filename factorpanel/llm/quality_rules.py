"""Filter documents with a cascade of quality rules, ordered to minimise evaluation cost.

A rule compares two count metrics of a text. Each metric's run time and each rule's rejections are
profiled on a sample. The rules are then ordered by rejections per second, and a metric is computed
only for texts that passed the earlier rules. The order affects cost but never which texts are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import apply_text_udf, struct_array
from factorpanel.llm.words import (
    NOT_SPACE,
    iter_chunks,
    classify_bytes,
    lengths_to_offsets,
    run_start_mask,
    split_chunk,
    mix64,
    to_utf8,
    hash_word_ngrams,
)

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 5

_BYTE_VALUES = np.arange(256)


def _count_marked_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_bytes(wanted: np.ndarray, texts: pa.Array) -> np.ndarray:
    encoded = (to_utf8(piece) for piece, _ in split_chunk(texts))
    return sum(
        _count_marked_per_row(classify_bytes(data, wanted), offsets)
        for data, offsets in encoded
    )


def _count_words(texts: pa.Array) -> np.ndarray:
    def count_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        in_word = classify_bytes(data, NOT_SPACE)
        after_boundary = np.append(True, ~in_word)
        after_boundary[offsets] = True
        return _count_marked_per_row(in_word & after_boundary[:-1], offsets)

    return sum(count_word_starts(*to_utf8(piece)) for piece, _ in split_chunk(texts))


def _iter_nonblank_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in texts.cast(pa.large_binary()).to_pylist():
        yield [line for line in text.split(b"\n") if line.strip()]


def _count_lines(texts: pa.Array) -> np.ndarray:
    return np.array([len(lines) for lines in _iter_nonblank_lines(texts)])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    return np.array(
        [len(lines) - len(set(lines)) for lines in _iter_nonblank_lines(texts)]
    )


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    ngrams, offsets = hash_word_ngrams(texts, REPEAT_WINDOW)
    ngrams += np.repeat(mix64(np.arange(len(texts))), np.diff(offsets))
    order = np.argsort(ngrams)
    is_run_start = run_start_mask(ngrams[order])
    is_repeated = np.empty(len(ngrams), bool)
    is_repeated[order] = ~(is_run_start & np.roll(is_run_start, -1))
    # Pad for the words after each text's last n-gram start, so the mask has one entry per word.
    repeat_starts = np.insert(
        is_repeated, np.repeat(offsets[1:], REPEAT_WINDOW - 1), False
    )
    is_covered = np.any(
        [np.roll(repeat_starts, shift) for shift in range(REPEAT_WINDOW)], axis=0
    )
    return _count_marked_per_row(
        is_covered, lengths_to_offsets(np.diff(offsets) + REPEAT_WINDOW - 1)
    )


type Measures = Mapping[str, Callable[[pa.Array], np.ndarray]]

METRICS = {
    # Runs of characters other than ASCII whitespace.
    "n_words": _count_words,
    # Code points in words: non-whitespace bytes, excluding UTF-8 continuation bytes.
    "word_chars": partial(_count_bytes, NOT_SPACE & (_BYTE_VALUES >> 6 != 0b10)),
    "n_symbols": partial(_count_bytes, np.isin(_BYTE_VALUES, list(b"#*$%&|<>"))),
    "n_capitals": partial(
        _count_bytes, (_BYTE_VALUES >= ord("A")) & (_BYTE_VALUES <= ord("Z"))
    ),
    # Non-blank lines, and those that duplicate an earlier line.
    "n_lines": _count_lines,
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a 5-gram that repeats within the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
}


class QualityRule(NamedTuple):
    """Bounds on a metric, as an absolute count or as a percentage of the ``percent_of`` metric."""

    name: str
    measure: str
    percent_of: str | None = None
    least: int | None = None
    most: int | None = None

    def measures(self) -> set[str]:
        """Return the names of the metrics that the rule depends on."""
        return {self.measure, self.percent_of} - {None}

    def rejects(self, get_metric: Callable):
        """Flag out-of-bounds values. ``get_metric`` maps a metric name to its array or column."""
        value, scale = get_metric(self.measure), 1
        if self.percent_of:
            value = 100 * value
            scale = get_metric(self.percent_of)
        too_low = value < (self.least or 0) * scale
        return too_low if self.most is None else too_low | (value > self.most * scale)


TOO_SHORT = QualityRule("too_short", "n_words", least=10)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", "n_words", most=20)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", "n_symbols", "n_words", most=10),
    QualityRule("word_length", "word_chars", "n_words", least=200, most=1200),
    QualityRule("shouting", "n_capitals", "word_chars", most=50),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", most=50),
)


class RuleProfile(NamedTuple):
    """Profiling results for a sample: seconds per metric and text count per set of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    metrics: Measures = METRICS,
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Profile every rule on about ``sample_rows`` documents sampled from across the table."""
    required_metrics = {
        name: metrics[name] for rule in rules for name in rule.measures()
    }

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_chunks(batch["text"]):
                counts, records = {}, []
                for name, metric_fn in required_metrics.items():
                    start_time = time.thread_time()
                    counts[name] = metric_fn(texts)
                    records.append((True, [name], time.thread_time() - start_time))
                outcomes = zip(
                    *(rule.rejects(counts.get) for rule in rules), strict=True
                )
                for outcome, n_texts in Counter(outcomes).items():
                    names = [
                        rule.name
                        for rule, failed in zip(rules, outcome, strict=True)
                        if failed
                    ]
                    records.append((False, names, float(n_texts)))
                columns = list(zip(*records, strict=True))
                yield pa.record_batch(columns, ["timing", "names", "amount"])

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    totals = (
        sample.mapInArrow(
            profile_batches, "timing boolean, names array<string>, amount double"
        )
        .groupBy("timing", "names")
        .sum("amount")
        .collect()
    )
    return RuleProfile(
        {names[0]: amount for is_timing, names, amount in totals if is_timing},
        {
            frozenset(names): int(amount)
            for is_timing, names, amount in totals
            if not is_timing
        },
    )


def order_rules(
    rules: Sequence[QualityRule], profile: RuleProfile
) -> list[QualityRule]:
    """Order rules greedily by how many of the remaining texts they reject per second.

    A metric already computed for an earlier rule adds no cost. Ties are broken by lower cost, then
    by input order.
    """
    remaining, ordered = list(rules), []
    seconds, outcomes = dict(profile.seconds), dict(profile.outcomes)

    def priority(rule: QualityRule) -> tuple[float, float]:
        cost = sum(seconds.get(name, 0) for name in rule.measures()) + 1e-9
        return (
            sum(n for failed, n in outcomes.items() if rule.name in failed) / cost,
            -cost,
        )

    while remaining:
        best = max(remaining, key=priority)
        remaining.remove(best)
        ordered.append(best)
        seconds = {
            name: cost for name, cost in seconds.items() if name not in best.measures()
        }
        outcomes = {
            failed: n for failed, n in outcomes.items() if best.name not in failed
        }
    return ordered


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    metrics: Measures = METRICS,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first rule that the text fails.

    Metrics named in ``report`` are added as columns, so they are computed even for rejected texts.
    """

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        cache = {name: np.full(len(texts), -1) for name in metrics}

        def get_metric(rows: np.ndarray, name: str) -> np.ndarray:
            if len(missing := rows[cache[name][rows] < 0]):
                cache[name][missing] = metrics[name](texts.take(missing))
            return cache[name][rows]

        passing_rows = all_rows = np.arange(len(texts))
        rejected_by = np.full(len(texts), None)
        for rule in rules:
            is_rejected = rule.rejects(partial(get_metric, passing_rows))
            rejected_by[passing_rows[is_rejected]] = rule.name
            passing_rows = passing_rows[~is_rejected]
        reported = {name: get_metric(all_rows, name) for name in report}
        return struct_array(**reported, rejected_by=pa.array(rejected_by, pa.string()))

    result_type = "".join(f"{name} long, " for name in report) + "rejected_by string"
    result = apply_text_udf(evaluate_rules, result_type, "text")
    columns = {name: result[name] for name in (*report, "rejected_by")}
    return docs.withColumns({**columns, "kept": F.isnull(result["rejected_by"])})


def run_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    metrics: Measures = METRICS,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Profile, order and apply ``rules``; see :func:`apply_rules` for the columns added.

    Each row is evaluated independently on its full text, without truncation or a shuffle. A null
    text is treated as empty: all its metrics are 0. Reported metrics are always computed, so they
    add no cost to their rules. Because the order depends on timings, a text that fails several
    rules may get a different ``rejected_by`` from run to run.
    """
    if rules:
        seconds, outcomes = profile_rules(docs, rules, metrics, sample_rows)
        rules = order_rules(
            rules, RuleProfile({**seconds, **dict.fromkeys(report, 0.0)}, outcomes)
        )
    return apply_rules(docs, rules, metrics, report)
