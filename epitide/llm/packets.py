"""Pack integer sequences into binary values, for shuffles with one entry per corpus token.

One row per entry would cost about 30 bytes and a round trip through the JVM. Instead, a task sends
each destination a single row containing all of its entries as varints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from epitide.llm import arrays

_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack(
    offsets: np.ndarray, values: np.ndarray, rising: bool = False
) -> pa.BinaryArray:
    """Varint-encode the values between each pair of adjacent offsets into one binary value.

    Set ``rising`` to delta-encode values that are mostly ascending.
    """
    remaining = values.astype(np.uint64)
    if rising:
        group_starts = offsets[:-1][np.diff(offsets) > 0]
        remaining[1:] = np.diff(remaining)
        remaining[group_starts] = values[group_starts].astype(np.uint64)
    byte_offsets = arrays.lengths_to_offsets(
        1 + np.searchsorted(_VARINT_THRESHOLDS, remaining, "right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return arrays.binary_array(byte_offsets[offsets], data)


def unpack(
    packed: pa.Array | pa.ChunkedArray, rising: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the offsets and values encoded by :func:`pack`."""
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    byte_offsets, data = arrays.binary_offsets_and_bytes(combined)
    positions = np.flatnonzero(data < 128)
    offsets = np.searchsorted(positions, byte_offsets)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        previous_bytes = data[positions - 1]
        has_more = previous_bytes > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | previous_bytes[has_more] & 127
    if rising:
        prefix_sums = arrays.lengths_to_offsets(values)
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return offsets, values


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a stable sort order by destination, the group offsets and each group's destination."""
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    offsets = arrays.run_offsets(downcast[order])
    return order, offsets, destinations[order[offsets[:-1]]].astype(np.int64)
