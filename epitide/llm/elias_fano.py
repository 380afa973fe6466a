"""Elias-Fano encoding of sorted integers, with vectorized lookups on the encoded buffer.

Each value is split into low and high bits. The low bits are bit-packed. The high bits are
unary-coded: a zero starts each bucket, followed by a one for each value in that bucket. This
takes about 2 + log2(max_value / count) bits per value.
"""

from __future__ import annotations

import numpy as np

from epitide.llm import arrays

_HEADER_BYTES = 16
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BYTE_BITS.sum(axis=1, dtype=np.uint8)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of integers in the range [0, 2**56)."""
    low_bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
    as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(as_bytes, axis=1, count=low_bits, bitorder="little")
    highs = np.zeros((int(values[-1]) >> low_bits) + len(values) + 3, np.uint8)
    highs[(values >> low_bits) + np.arange(1, len(values) + 1)] = 1
    header = np.array([len(values), low_bits], "<i8")
    parts = (np.packbits(bits, bitorder="little").tobytes() for bits in (lows, highs))
    return header.tobytes() + bytes(8).join(parts)


class _SelectIndex:
    """Select index that finds the n-th set bit, or the n-th unset bit if ``xor_mask`` is 255."""

    def __init__(self, data: np.ndarray, xor_mask: int) -> None:
        self.data, self.flip = data, xor_mask
        self.before = arrays.lengths_to_offsets(_BYTE_POPCOUNT[data ^ xor_mask])

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.before, ranks, "right") - 1
        return (
            8 * idx
            + _SELECT_IN_BYTE[self.data[idx] ^ self.flip, ranks - self.before[idx]]
        )


class EliasFano:
    """Zero-copy view of encoded values. The buffer is read in place and may be memory-mapped."""

    def __init__(self, buffer: object) -> None:
        self.count, self.low_bits = np.frombuffer(buffer, "<i8", 2).tolist()
        low_bytes = (self.count * self.low_bits + 7) // 8
        self._word_at = np.ndarray(
            low_bytes + 1, "<i8", buffer, _HEADER_BYTES, strides=1
        )
        highs = np.frombuffer(buffer, np.uint8, offset=_HEADER_BYTES + low_bytes + 8)
        self._one = _SelectIndex(highs, 0)
        self._zero = _SelectIndex(highs, 255)
        self._low_mask = (1 << self.low_bits) - 1
        self._empty_bucket = self._zero.before[-1] - 2

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self.low_bits
        return self._word_at[bit_offsets >> 3] >> (bit_offsets & 7) & self._low_mask

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._one(places) - places - 1) << self.low_bits | self._low(places)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        bucket = np.minimum(targets >> self.low_bits, self._empty_bucket)
        target_lows = targets & self._low_mask
        first = self._zero(bucket) - bucket
        end = self._zero(bucket + 1) - bucket - 1
        active = np.flatnonzero(first < end)
        left, right, keys = first[active], end[active], target_lows[active]
        while len(active):
            mid = (left + right) >> 1
            is_less = self._low(mid) < keys
            left, right = np.where(is_less, mid + 1, left), np.where(
                is_less, right, mid
            )
            first[active] = left
            remaining = np.flatnonzero(left < right)
            active, left, right, keys = (
                x[remaining] for x in (active, left, right, keys)
            )
        return first, (first < end) & (self._low(first) == target_lows)
