"""Vectorised tokenisation and hashing of the texts in one Arrow batch, run inside a task.

Ragged data uses the Arrow layout: a flat array plus ``offsets`` marking the start of each row.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target chunk size. Intermediate arrays use a few dozen times as much memory.
CHUNK_BYTES = 1 << 19

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*$"""
# Scripts written without spaces between words. Each character is treated as a term.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, in order. Positions are byte offsets into the concatenated texts."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than ``numpy.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and row offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of :func:`to_utf8`."""
    buffers = pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def classify_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map bytes through a 256-byte lookup ``table`` without upcasting them to indices."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def iter_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, chunk)`` for chunks of whole texts totalling about :data:`CHUNK_BYTES`.

    Nulls become empty strings. An oversized text gets its own chunk; see :func:`split_chunk`.
    """
    texts = texts.fill_null("")
    offsets = to_utf8(texts)[1]
    is_chunk_start = run_start_mask(offsets[:-1] // CHUNK_BYTES) | (
        np.diff(offsets) > CHUNK_BYTES
    )
    for start, end in pairwise([*np.flatnonzero(is_chunk_start).tolist(), len(texts)]):
        yield slice(start, end), texts[start:end]
    # Arrow pools freed memory, which would count against the executor's limit while a worker idles.
    pa.default_memory_pool().release_unused()


def split_chunk(
    chunk: pa.Array, overlap: int = 0, word_bytes: np.ndarray = NOT_SPACE
) -> Iterator[tuple[pa.Array, int]]:
    """Split a single oversized text at word boundaries; yield any other chunk unchanged.

    Yields ``(segment, repeated_word_count)``, with segments of about :data:`CHUNK_BYTES`. Each
    segment after the first starts with the last ``overlap`` words of the previous one.
    """
    data = to_utf8(chunk)[0]
    start = 0
    width = CHUNK_BYTES
    while len(chunk) == 1 and start + width < len(data):
        is_word_byte = classify_bytes(data[start : start + width], word_bytes)
        word_starts = np.flatnonzero(is_word_byte & run_start_mask(is_word_byte))
        if len(word_starts) <= 2 * overlap + 1:
            width *= 2
            continue
        yield from_utf8(data[start:], [0, word_starts[-1]]), overlap if start else 0
        start = start + word_starts[-1 - overlap]
        width = CHUNK_BYTES
    yield (
        (from_utf8(data[start:], [0, len(data) - start]), overlap)
        if start
        else (chunk, 0)
    )


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def count_values_across_parts(
    parts: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the :func:`tally` of one or more arrays, holding one array in memory at a time."""
    partial_counts = map(tally, parts)
    values, counts = next(partial_counts)
    for new_values, new_counts in partial_counts:
        values, inverse_indices = np.unique(
            np.append(values, new_values), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(counts, new_counts)).astype(
            np.int64
        )
    return values, counts


def _tokenize_chunk(texts: pa.Array, word_bytes: np.ndarray) -> TokenizedTexts:
    data, text_offsets = to_utf8(texts)
    is_word_byte = classify_bytes(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = from_utf8(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        offsets, starts, ends, encoded.indices.to_numpy(), encoded.dictionary
    )


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> TokenizedTexts:
    """Tokenise texts into maximal runs of ``word_bytes``; by default, split on ASCII whitespace.

    A single oversized text is tokenised in segments, and its result uses 12 bytes per word.
    """
    if len(texts) > 1 or len(to_utf8(texts)[0]) <= CHUNK_BYTES:
        return _tokenize_chunk(texts, word_bytes)
    token_arrays = []
    vocabularies = []
    shifts = np.zeros((3, 1), np.int32)
    for segment, _ in split_chunk(texts, 0, word_bytes):
        tokens = _tokenize_chunk(segment, word_bytes)
        num_bytes = len(to_utf8(segment)[0])
        token_arrays.append(
            np.array([tokens.starts, tokens.ends, tokens.codes], np.int32) + shifts
        )
        vocabularies.append(tokens.vocabulary)
        shifts[:, 0] += num_bytes, num_bytes, len(tokens.vocabulary)
    starts, ends, codes = np.hstack(token_arrays)
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    codes[:] = encoded.indices.to_numpy()[codes]
    return TokenizedTexts(
        np.array([0, len(codes)]), starts, ends, codes, encoded.dictionary
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts into lowercase alphanumeric terms, ignoring case and punctuation."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    # Characters in the _UNSPACED scripts all take at least three UTF-8 bytes.
    if to_utf8(cleaned)[0].max(initial=0) >= 0xE0:
        cleaned = pc.replace_substring_regex(cleaned, _UNSPACED, r" \0 ")
    return split_words(pc.utf8_lower(cleaned), ALPHANUMERIC)


def sentence_offsets(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return sentence offsets into ``words``, splitting on terminal punctuation and newlines."""
    is_start = np.zeros(len(words.codes) + 1, bool)
    ends_sentence = pc.match_substring_regex(words.vocabulary, _SENTENCE_END)
    is_start[1:] = ends_sentence.to_numpy(zero_copy_only=False)[words.codes]
    is_start[
        np.searchsorted(words.starts, np.flatnonzero(to_utf8(texts)[0] == ord("\n")))
    ] = True
    is_start[words.offsets] = True
    return np.flatnonzero(is_start)


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences, including trailing whitespace, and each text's offset into them."""
    words, (data, _) = split_words(texts), to_utf8(texts)
    boundaries = sentence_offsets(texts, words)
    sentences = from_utf8(data, np.append(words.starts[boundaries[:-1]], len(data)))
    return sentences, np.searchsorted(boundaries, words.offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit xxHash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function with the SplitMix64 constants."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive, position-independent rolling hash per ``hashes[start:end]``."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(hashes)), out=sums[1:])
    sums[1:] *= hashes
    span_sums = np.cumsum(sums, out=sums)[ends] - sums[starts]
    base_inverse = np.uint64(pow(_HASH_BASE, -1, 1 << 64))
    return mix64(
        span_sums
        * np.cumprod(np.broadcast_to(base_inverse, len(sums)), out=sums)[starts]
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and row offsets. A non-empty row shorter than ``n`` is one n-gram."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - n + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, n), counts)
    return hash_spans(hashes, starts, ends), lengths_to_offsets(counts)


def hash_word_ngrams(chunk: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`hash_ngrams` to a chunk's words, streaming a long text to limit memory use."""
    tokenised = (split_words(segment) for segment, _ in split_chunk(chunk, n - 1))
    hashes, offsets = zip(
        *(hash_ngrams(words.hashes(), words.offsets, n) for words in tokenised)
    )
    return np.concatenate(hashes), sum(offsets)
