"""Threshold retrieval using block-max WAND, vectorised over a batch of queries.

WAND (Broder et al., 2003) keeps a cursor on the posting list of each query term, and skips to the
first entry at which the lists' maximum impacts add up to the threshold. Block maxima (Ding and
Suel, 2011) tighten those bounds. Here a block is a fixed range of entries, the same in all lists.
"""

from typing import NamedTuple

import numpy as np

from factorpanel.llm.words import run_start_mask

ENTRIES_PER_BLOCK = 8


class InvertedIndex(NamedTuple):
    """Inverted index with postings numbered in entry order, so sorting cursors sorts entries.

    Every list ends with a shared sentinel posting that has zero impact and sorts after all entries.
    """

    n_entries: int
    entries: np.ndarray
    impacts: np.ndarray
    list_maxima: np.ndarray
    block_maxima: np.ndarray
    # Skip pointers: the first posting of the same list in a later block.
    skips: np.ndarray
    # `bases` is the offset of each posting's list in the key space; `postings` aligns with `keys`.
    bases: np.ndarray
    keys: np.ndarray
    postings: np.ndarray

    def end(self) -> int:
        """Return the sentinel posting that ends every list."""
        return len(self.entries) - 1

    def first_postings(self, terms: np.ndarray) -> np.ndarray:
        """Return the first posting of each term, or the sentinel for term -1."""
        positions = np.searchsorted(
            self.keys, terms.astype(np.int64) * (self.n_entries + 1)
        )
        return np.where(terms < 0, np.int32(self.end()), self.postings[positions])

    def advanced(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each cursor's first posting at or after its target; one skip usually suffices."""
        next_cursors = self.skips.take(cursors)
        in_block = (
            self.entries.take(cursors) // ENTRIES_PER_BLOCK
            == targets // ENTRIES_PER_BLOCK
        )
        misses = np.flatnonzero(in_block | (self.entries.take(next_cursors) < targets))
        search_keys = self.bases.take(cursors[misses]) + targets[misses]
        next_cursors[misses] = self.postings.take(
            np.searchsorted(self.keys, search_keys)
        )
        return next_cursors


def _run_maxima(is_run_start: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def build_inverted_index(
    entries: np.ndarray, terms: np.ndarray, impacts: np.ndarray
) -> InvertedIndex:
    """Index one or more postings, sorted by entry. Entry and term IDs are zero-based."""
    n_entries = int(entries[-1]) + 1
    sentinel = len(entries)
    bases = terms.astype(np.int64) * (n_entries + 1)
    by_term = np.argsort(bases + entries)
    is_list_start = run_start_mask(terms[by_term])
    is_block_start = is_list_start | run_start_mask(
        entries[by_term] // ENTRIES_PER_BLOCK
    )
    maxima = np.zeros((2, sentinel + 1), np.int32)
    maxima[:, by_term] = [
        _run_maxima(mask, impacts[by_term]) for mask in (is_list_start, is_block_start)
    ]
    block_starts = np.flatnonzero(is_block_start)[1:]
    skips = np.full(sentinel + 1, sentinel, np.int32)
    next_blocks = np.append(
        np.where(is_list_start[block_starts], sentinel, by_term[block_starts]), sentinel
    )
    skips[by_term] = next_blocks[np.cumsum(is_block_start) - 1]

    keys = np.concatenate([bases + entries, bases[by_term][is_list_start] + n_entries])
    order = np.argsort(keys)
    return InvertedIndex(
        n_entries,
        np.append(entries, n_entries).astype(np.int32),
        np.append(impacts, 0).astype(np.int32),
        *maxima,
        skips,
        np.append(bases, 0),
        keys[order],
        np.minimum(order, sentinel).astype(np.int32),
    )


def retrieve(index: InvertedIndex, cursors: np.ndarray, threshold: int) -> np.ndarray:
    """Return ``query, entry, score`` for every entry whose score reaches a positive ``threshold``.

    ``cursors`` has one row per query, holding the first posting of each term and padded with the
    sentinel. Duplicate terms count once.
    """
    cursors = np.sort(
        np.pad(cursors, ((0, 0), (0, 1)), constant_values=index.end()), axis=1
    )
    cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = index.end()
    queries = np.arange(len(cursors))
    hits = [np.empty((0, 3), np.int64)]

    def find_pivots(maxima: np.ndarray) -> np.ndarray:
        meets_threshold = (
            np.cumsum(maxima.take(cursors), axis=1, dtype=np.int32) >= threshold
        )
        meets_threshold[:, -1] = True
        return entries[np.arange(len(entries)), meets_threshold.argmax(axis=1)]

    while len(queries):
        cursors.sort(axis=1)
        # Keep one column of exhausted cursors as the fallback for queries with no other pivot.
        cursors = cursors[:, : np.searchsorted(cursors.min(axis=0), index.end()) + 1]
        entries = index.entries.take(cursors)
        block_ends = (entries[:, 0] // ENTRIES_PER_BLOCK + 1) * ENTRIES_PER_BLOCK
        block_pivots = find_pivots(index.block_maxima)
        list_pivots = find_pivots(index.list_maxima)
        targets = np.where(
            block_pivots < block_ends, block_pivots, np.maximum(list_pivots, block_ends)
        )

        aligned = np.flatnonzero(targets == entries[:, 0])
        on_target = entries[aligned] == targets[aligned, None]
        scores = (index.impacts.take(cursors[aligned]) * on_target).sum(axis=1)
        scored = np.column_stack([queries[aligned], targets[aligned], scores])
        hits.append(scored[scores >= threshold])
        targets[aligned] += 1

        is_active = targets < index.n_entries
        queries, cursors, targets = (
            queries[is_active],
            cursors[is_active],
            targets[is_active],
        )
        needs_advance = entries[is_active] < targets[:, None]
        cursors[needs_advance] = index.advanced(
            cursors[needs_advance], np.repeat(targets, needs_advance.sum(axis=1))
        )
    return np.concatenate(hits)
