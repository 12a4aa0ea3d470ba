"""Vectorised hashing of words and byte strings in Arrow text columns.

A text column is handled as one run of UTF-8 bytes with document offsets.
Prefix polynomial hashes give the hash of any substring in constant time. They
are taken twice, modulo 2**64 and modulo a prime: the first has the fewer
chance collisions, but is equal for certain regular sequences, which the second
tells apart. A final mixing step spreads both over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1
SLICE_BYTES = 250_000

_PRIME = 2**31 - 1
_PRIME_BASE = 1_389_796_817

_powers = {_BASE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    out = values ^ (values >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def powers(base: int, length: int) -> np.ndarray:
    """``base ** i`` for i below ``length``, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:length]


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below 2**62 modulo 2**31 - 1, without a division."""
    for _ in range(2):
        values = (values & np.uint64(_PRIME)) + (values >> np.uint64(31))
    return np.where(values >= _PRIME, values - np.uint64(_PRIME), values)


def prime_powers(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo the prime for i below ``length``, kept for the next call."""
    known = _powers.get((base, _PRIME), np.ones(1, np.uint64))
    while len(known) < length:
        known = np.concatenate([known, _reduced(known * np.uint64(pow(base, len(known), _PRIME)))])
    _powers[base, _PRIME] = known
    return known[:length]


class Prefixes:
    """Prefix hashes of a sequence; the hash of any part in constant time.

    The sequence is a run of bytes, or of 64-bit hashes such as those of words.
    """

    def __init__(self, data: np.ndarray):
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(_BASE, n), out=self.sums[1:])
        self.unshift = powers(pow(_BASE, -1, 2**64), n + 1)
        # Below 2**31 each, so that their sum fits for any text.
        self.prime_sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_reduced((values >> np.uint64(33)) * prime_powers(_PRIME_BASE, n)), out=self.prime_sums[1:])
        self.prime_unshift = prime_powers(pow(_PRIME_BASE, -1, _PRIME), n + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both unmixed hashes of ``data[start:end]``, as if it began at 0."""
        prime = _reduced(_reduced(self.prime_sums[end] - self.prime_sums[start]) * self.prime_unshift[start])
        return (self.sums[end] - self.sums[start]) * self.unshift[start], prime

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair of positions."""
        return _joined(*self.raw(start, end))

    def without(self, start, cut_start, cut_end, end) -> np.ndarray:
        """Hash of ``data[start:end]`` with ``data[cut_start:cut_end]`` deleted."""
        head, prime_head = self.raw(start, cut_start)
        tail, prime_tail = self.raw(cut_end, end)
        length, shift = len(self.sums), cut_start - start
        return _joined(head + tail * powers(_BASE, length)[shift],
                       _reduced(prime_head + prime_tail * prime_powers(_PRIME_BASE, length)[shift]))


def _joined(value: np.ndarray, prime: np.ndarray) -> np.ndarray:
    return mix(value + prime * np.uint64(0xA24BAED4963EE407))


def slices(batches: Iterator[pa.RecordBatch], text: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text.

    A longer text forms a slice of its own, so memory follows the longest text.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and its offsets; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    return data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))


def word_bounds(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run without white space (0x20, 0x09-0x0D).

    No word crosses a position in ``breaks`` (document or line starts).
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[breaks] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends
