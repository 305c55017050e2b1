"""Compile a BPE tokenizer into a deterministic transducer that counts tokens.

The transducer reads code points. A state consists of the current word's character class and its
pending suffix, whose tokenization could still change. Each transition outputs the number of tokens
it finalises. Lowercasing, pre-tokenization and merges are all encoded in the transitions.

The tokens before any token boundary in a word equal the tokenization of the text before that
boundary. The token covering the latest byte must start at an offset where the remaining bytes are
a prefix of some token. A boundary is therefore final once the tokenizations of the text before all
such offsets share it.

A vocabulary allows far more states than any corpus reaches. As in the lazy DFA of a regex engine,
transitions are therefore compiled on first use and cached in tables of bounded size.
"""

import json
import math
import re
import unicodedata
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

START_STATE = 0
# A worker's tables are reset once they exceed this many transitions (about 250 MB).
MAX_TRANSITIONS = 1_000_000

# Supported tokenizers split text into contractions, letter runs, single digits and symbol runs.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_SPACE, _LETTER, _DIGIT, _SIGN, _QUOTE = " a0!'"
_CHAR_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _DIGIT: r"\p{N}"}
# Placeholder for a special token in the input. Valid text never contains a surrogate.
_SPECIAL_TOKEN_SENTINEL = "\ud800"
_SYMBOL_BITS, _SLOT_BITS = 21, 21


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def read_tokenizer(path: str) -> dict:
    """Read the :class:`Transducer` arguments from a ``tokenizers`` JSON file.

    Raises ``ValueError`` unless it defines a lowercasing BPE tokenizer over :data:`WORD_PATTERN`.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    suffix = model.get("end_of_word_suffix") or ""
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or model["type"] != "BPE"
        or any(map(model.get, model_options))
        or any(token[option] for token in added_tokens for option in token_options)
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
        or any(
            {byte, byte + suffix} - model["vocab"].keys()
            for byte in _bytes_to_unicode()
        )
    ):
        raise ValueError(f"cannot compile the tokenizer in {path}")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    return {
        "merges": merges,
        "suffix": suffix,
        "specials": [token["content"] for token in added_tokens],
    }


class Transducer:
    """Token counter for BPE ``merges`` with an end-of-word ``suffix``. States have integer IDs."""

    def __init__(self, merges: list[tuple[str, str]], suffix: str, specials: list[str]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._suffix = suffix
        self._spellings = _bytes_to_unicode()
        tokens = [
            *self._spellings,
            *("".join(pair).removesuffix(suffix) for pair in merges),
        ]
        self._beginnings = {
            token[: end + 1] for token in tokens for end in range(len(token))
        }
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._clear()

    def symbols(self, text: str) -> str:
        """Return the input symbols: ``text`` in NFC, with special tokens replaced by a sentinel."""
        to_nfc = normalizers.NFC().normalize_str
        return _SPECIAL_TOKEN_SENTINEL.join(
            part if unicodedata.is_normalized("NFC", part) else to_nfc(part)
            for part in self._specials.split(text)
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
        slots = keys * 0x2545F4914F6CDD1D >> 64 - _SLOT_BITS
        cached_keys, arcs = self._slots.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            arcs[misses] = [self._arc(key) for key in keys[misses].tolist()]
            self._slots[slots[misses]] = np.column_stack([keys[misses], arcs[misses]])
        return arcs >> 32, arcs & 0xFFFFFFFF

    def trimmed(self, state_id: int) -> int:
        """Reset the tables if they are full, and return the given state's possibly new ID."""
        state = self._states[state_id]
        if len(self._arcs) > MAX_TRANSITIONS:
            self._clear()
        return self._number(state)

    def _clear(self) -> None:
        # A state is its character class followed by the pending bytes, in byte-level encoding.
        self._states, self._numbers = [_SPACE], {_SPACE: START_STATE}
        # All compiled transitions, plus a direct-mapped cache of the most recently used ones.
        self._arcs, self._slots = {}, np.full((1 << _SLOT_BITS, 2), -1)
        self._boundaries, self._lowered = cache(self._merge), cache(self._classify)

    def _number(self, state: str) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _arc(self, key: int) -> int:
        if key not in self._arcs:
            state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
            is_special = chr(symbol) == _SPECIAL_TOKEN_SENTINEL
            characters = self._lowered(" " if is_special else chr(symbol))
            state, emitted = self._read(self._states[state_id], characters)
            self._arcs[key] = self._number(state) << 32 | emitted + is_special
        return self._arcs[key]

    def _classify(self, text: str) -> list[tuple[str, str]]:
        """Lowercase, classify and encode each character, using the tokenizer's Unicode tables."""

        def matches_class(kind: str, char: str) -> bool:
            return not pre_tokenizers.Split(
                Regex(_CHAR_CLASS_PATTERNS[kind]), "removed"
            ).pre_tokenize_str(char)

        return [
            (
                next(
                    (
                        kind
                        for kind in _CHAR_CLASS_PATTERNS
                        if matches_class(kind, char)
                    ),
                    _SIGN,
                ),
                "".join(self._spellings[byte] for byte in char.encode()),
            )
            for char in normalizers.Lowercase().normalize_str(text)
        ]

    def _read(self, state: str, characters: list[tuple[str, str]]) -> tuple[str, int]:
        total = 0
        for kind, encoded in characters:
            state, emitted = self._follow(state[0], state[1:], kind, encoded)
            total += emitted
        return state, total

    def _follow(
        self, within: str, pending: str, kind: str, encoded: str
    ) -> tuple[str, int]:
        """Consume one character and return the next state and the number of tokens finalised."""
        if within == _QUOTE:
            if pending + encoded in CONTRACTIONS:
                return _SPACE, self._ended(pending + encoded)
            if any(
                contraction.startswith(pending + encoded)
                for contraction in CONTRACTIONS
            ):
                return _QUOTE + pending + encoded, 0
            return self._read(
                _SIGN + "'", [*self._lowered(pending[1:]), (kind, encoded)]
            )
        if kind == within != _SPACE:
            return self._settle(kind, pending + encoded, 0)
        if kind == _SPACE:
            return _SPACE, self._ended(pending)
        if kind == _DIGIT:
            return _SPACE, self._ended(pending) + self._ended(encoded)
        return self._settle(
            _QUOTE if encoded == "'" else kind, encoded, self._ended(pending)
        )

    def _settle(self, kind: str, pending: str, emitted: int) -> tuple[str, int]:
        """Emit the leading tokens of a partial word that no further input can change."""
        final_mask = -1
        for start in range(len(pending)):
            if pending[start:] in self._beginnings:
                final_mask &= self._boundaries(pending[:start])
        return (
            kind + pending[final_mask.bit_length() :],
            emitted + final_mask.bit_count(),
        )

    def _ended(self, pending: str) -> int:
        return self._merge(pending, self._suffix).bit_count()

    def _merge(self, encoded: str, suffix: str = "") -> int:
        """Apply the BPE merges and return a bitmask marking the last byte of each token."""
        parts = [*encoded[:-1], encoded[-1] + suffix] if encoded else []
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(parts)]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
        boundary_mask = 0
        for part in parts:
            boundary_mask |= 1 << boundary_mask.bit_length() + len(part) - 1
        return boundary_mask
