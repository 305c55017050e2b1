"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end.

A CRC is linear over GF(2): ``crc(a + b) = shift_crcs(crc(a), len(b)) ^ crc(b)``, where the shift
multiplies by ``x ** (8 * len(b))`` modulo the generator. Shifting the shorter prefix therefore
cancels it out of the longer one, so the cost of an n-gram does not depend on its word count.
"""

import zlib
from itertools import accumulate

import numpy as np

# The CRC-32 generator polynomial, in bit-reversed form.
CRC32_POLYNOMIAL = 0xEDB88320
LANE_BYTES = 256

_RADIX, _PLACES = 16, 8


def _build_crc_table() -> np.ndarray:
    """Build the CRC-32 lookup table, indexed by the low byte shifted out of the register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(CRC32_POLYNOMIAL)
    return table


def _apply_linear_maps(
    tables: np.ndarray, map_indices: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    """Apply the linear maps at ``map_indices``, each stored as four per-byte lookup tables."""
    result = np.zeros_like(crcs)
    for byte in range(4):
        result ^= tables.take((map_indices * 4 + byte) * 256 + (crcs >> 8 * byte & 255))
    return result


def _build_shift_tables() -> np.ndarray:
    """Build a shift table for each hexadecimal digit value and position of a length."""
    identity = (np.arange(256) << 8 * np.arange(4)[:, None]).astype(np.uint32)
    tables = []
    unit_shift = _CRC_TABLE[identity & 255] ^ identity >> 8
    for _ in range(_PLACES):
        digit_tables = [identity]
        for _ in range(_RADIX):
            digit_tables.append(_apply_linear_maps(unit_shift, 0, digit_tables[-1]))
        unit_shift = digit_tables.pop()
        tables.append(digit_tables)
    return np.array(tables)


_CRC_TABLE = _build_crc_table()
_SHIFT_TABLES = _build_shift_tables()


def shift_crcs(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each CRC's contribution to the combined CRC after appending ``lengths`` bytes."""
    crcs = _apply_linear_maps(_SHIFT_TABLES[0], lengths % _RADIX, crcs)
    pending = np.flatnonzero(lengths >= _RADIX)
    for position in range(1, _PLACES):
        pending = pending[lengths[pending] >= _RADIX**position]
        digits = lengths[pending] // _RADIX**position % _RADIX
        crcs[pending] = _apply_linear_maps(
            _SHIFT_TABLES[position], digits, crcs[pending]
        )
    return crcs


def compute_prefix_crcs(data: np.ndarray) -> np.ndarray:
    """Return the CRC of every prefix of ``data``, from the empty prefix to the full array.

    Each lane's initial CRC is computed sequentially, then all lanes advance together byte by byte.
    """
    lanes = np.pad(data, (0, LANE_BYTES - len(data) % LANE_BYTES)).reshape(
        -1, LANE_BYTES
    )
    initial_crcs = accumulate(
        lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
    )
    registers = ~np.fromiter(initial_crcs, np.uint32)
    crcs = np.empty(lanes.shape, np.uint32)
    for offset, column in enumerate(np.ascontiguousarray(lanes.T)):
        crcs[:, offset] = ~registers
        registers = (
            _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return crcs.ravel()[: len(data) + 1]


def compute_substring_crcs(
    prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC of each ``[start, end)`` range, given :func:`compute_prefix_crcs` output."""
    return prefix_crcs[ends] ^ shift_crcs(prefix_crcs[starts], ends - starts)
