"""Count tokens exactly without materialising them, by running a transducer over chunks in lockstep.

Texts are split into fixed-length chunks, regardless of word boundaries. A chunk's state map gives
the exit state and token count for each possible entry state. These maps compose associatively, so a
parallel prefix scan (Ladner and Fischer, "Parallel Prefix Computation", 1980) computes the token
count before every chunk in a logarithmic number of vectorised steps.
"""

import os
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm.frames import apply_text_udf
from factorpanel.llm.transducer import START_STATE, Transducer, read_tokenizer
from factorpanel.llm.words import lengths_to_offsets, split_chunk

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
# Prime, so that chunk boundaries quickly cycle through every phase of a long periodic sequence.
CHUNK_SYMBOLS = 61
CHUNKS_AT_ONCE = 8_192


class StateMaps(NamedTuple):
    """State maps for all chunks, encoded as ``chunk << 32 | state`` and sorted by ``entries``."""

    entries: np.ndarray
    exits: np.ndarray
    tokens: np.ndarray


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> StateMaps:
    """Build each chunk's map for the start state and every exit state of the previous chunk."""
    columns = np.ascontiguousarray(chunks.T)
    end = len(chunks) << 32
    trace, cumulative_counts = np.zeros((2, len(columns) + 1, len(chunks)), np.int32)
    for n, symbols in enumerate(columns):
        trace[n + 1], emitted = transducer.step(trace[n], symbols)
        cumulative_counts[n + 1] = cumulative_counts[n] + emitted

    def run_from(entries: np.ndarray) -> StateMaps:
        chunk_ids = entries >> 32
        states = entries & 0xFFFFFFFF
        exit_states = trace[-1, chunk_ids]
        tokens = cumulative_counts[-1, chunk_ids]
        active = np.arange(len(entries))
        for n, symbols in enumerate(columns):
            # A run that converges with the start-state run (all do at a space) ends the same way.
            differs = states != trace[n, chunk_ids[active]]
            active, states = active[differs], states[differs]
            if not len(active):
                break
            states, emitted = transducer.step(states, symbols[chunk_ids[active]])
            tokens[active] += emitted - (
                cumulative_counts[n + 1, chunk_ids[active]]
                - cumulative_counts[n, chunk_ids[active]]
            )
        exit_states[active] = states
        return StateMaps(entries, chunk_ids + 1 << 32 | exit_states, tokens)

    maps = [run_from(np.arange(len(chunks)) << 32 | START_STATE)]
    seen = set()
    frontier = np.append(maps[0].exits, initial_state)
    while (
        unvisited := set(
            frontier[(frontier < end) & (frontier & 0xFFFFFFFF != START_STATE)].tolist()
        )
        - seen
    ):
        seen |= unvisited
        maps.append(run_from(np.fromiter(unvisited, np.int64)))
        frontier = maps[-1].exits
    entries, exits, tokens = map(np.concatenate, zip(*maps))
    order = np.argsort(entries)
    return StateMaps(entries[order], exits[order], tokens[order])


def prefix_scan(maps: StateMaps, initial_state: int) -> tuple[np.ndarray, int]:
    """Return the cumulative token count at the end of each chunk, and the final state.

    Each step composes every map with its successor, doubling both the number of chunks that a map
    spans and the number of chunks whose entry state is known.
    """
    n_chunks = (maps.entries[-1] >> 32) + 1
    sentinel = len(maps.entries)
    successors = np.append(np.searchsorted(maps.entries, maps.exits), sentinel)
    tokens = np.append(maps.tokens, 0)
    path = np.searchsorted(maps.entries, [initial_state])
    prefix_sums = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        path, prefix_sums = np.append(path, successors[path]), np.append(
            prefix_sums, prefix_sums + tokens[path]
        )
        tokens = tokens + tokens[successors]
        successors = successors[successors]
    return prefix_sums[1 : n_chunks + 1], int(
        maps.exits[path[n_chunks - 1]] & 0xFFFFFFFF
    )


def count_tokens_per_text(texts: pa.Array, transducer: Transducer) -> pa.Array:
    """Count the tokens in each text. No token spans whitespace, so partial counts can be summed."""
    return pa.array(
        sum(_scan_token_counts(part, transducer) for part, _ in split_chunk(texts))
    )


def _scan_token_counts(texts: pa.Array, transducer: Transducer) -> np.ndarray:
    """Count tokens per text, padding each text's last chunk with spaces to end its last word."""
    symbols = [transducer.symbols(text) for text in texts.to_pylist()]
    chunk_counts = [len(sequence) // CHUNK_SYMBOLS + 1 for sequence in symbols]
    stream = "".join(
        sequence.ljust(n * CHUNK_SYMBOLS)
        for sequence, n in zip(symbols, chunk_counts, strict=True)
    )
    totals = [np.zeros(1, np.int64)]
    state = START_STATE
    batch_size = CHUNKS_AT_ONCE * CHUNK_SYMBOLS
    for start in range(0, len(stream), batch_size):
        encoded = stream[start : start + batch_size].encode(
            "utf-32-le", "surrogatepass"
        )
        chunks = np.frombuffer(encoded, "<i4").reshape(-1, CHUNK_SYMBOLS)
        state = transducer.trimmed(state)
        cumulative_counts, state = prefix_scan(
            build_state_maps(transducer, chunks, state), state
        )
        totals.append(totals[-1][-1] + cumulative_counts)
    return np.diff(np.concatenate(totals)[lengths_to_offsets(chunk_counts)])


def _count_batch_tokens(texts: pa.Array, shared: Broadcast) -> pa.Array:
    # Workers reuse a broadcast across tasks, so caching here preserves the compiled transitions.
    cache = shared.value
    if "machine" not in cache:
        cache["machine"] = Transducer(**cache["tokenizer"])
    return count_tokens_per_text(texts, cache["machine"])


def token_count(spark: SparkSession, tokenizer: str = TOKENIZER) -> Column:
    """Return a column with the token count of ``text``, e.g. for mixing sources by tokens.

    ``tokenizer`` is a file that only the driver needs to read. A relative path is resolved against
    the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    shared = spark.sparkContext.broadcast({"tokenizer": read_tokenizer(path)})
    return apply_text_udf(
        partial(_count_batch_tokens, shared=shared), "long", F.make_valid_utf8("text")
    )


def count_tokens(
    docs: DataFrame, tokenizer: str = TOKENIZER, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for texts above ``limit`` tokens.

    Counts match the tokenizer's, without BOS or EOS tokens. A special token's string in a text
    counts as one token, and an invalid UTF-8 byte is treated as U+FFFD. Rows are counted
    independently without a shuffle, so duplicates are kept. A null or empty text has 0 bytes and 0
    tokens. Very long texts are processed in full, :data:`CHUNKS_AT_ONCE` chunks at a time.
    """
    n_tokens = token_count(docs.sparkSession, tokenizer)
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )
