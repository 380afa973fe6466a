"""T-occurrence search in one block of an inverted index, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from epitide.llm import arrays

# Cost of a probe relative to a heap operation. It is low because probes are vectorised.
PROBE_COST = 0.002
_PROBE_BATCH_SIZE = 2**16


def merge_skip(
    posting_lists: list[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value found in at least ``threshold`` ascending lists.

    When the smallest value misses the threshold, the ``threshold - 1`` lists with the smallest
    heads skip ahead to the next list's head, since no smaller value can occur in enough lists.
    """
    heap = [
        (values[0], list_id, 0)
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= threshold:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield smallest, len(popped)
            target = smallest + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, pos in popped:
            next_pos = bisect_left(posting_lists[list_id], target, pos)
            if next_pos < len(posting_lists[list_id]):
                heappush(heap, (posting_lists[list_id][next_pos], list_id, next_pos))


class InvertedIndex:
    """Maps each term to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, sets: pa.Array | pa.ChunkedArray) -> None:
        offsets, values = arrays.list_offsets_and_values(sets)
        self.set_sizes = np.diff(offsets)
        self.terms, term_ids = np.unique(values, return_inverse=True)
        # Pack all posting lists into one sorted array, so one binary search can probe any of them.
        self.postings = np.sort(
            term_ids << 32 | arrays.lengths_to_parent_indices(self.set_sizes)
        )
        self.lengths = np.bincount(term_ids)
        self.lists = arrays.list_array(
            arrays.lengths_to_offsets(self.lengths), self.postings & 0xFFFFFFFF
        )

    def lists_of(self, query: np.ndarray) -> np.ndarray:
        """Return the posting list IDs for the query's terms, shortest list first."""
        positions = np.searchsorted(self.terms, query).clip(max=len(self.terms) - 1)
        list_ids = positions[self.terms[positions] == query]
        return list_ids[np.argsort(self.lengths[list_ids], kind="stable")]

    def next_matches(
        self, list_ids: np.ndarray, min_overlaps: np.ndarray, active_mask: np.ndarray
    ) -> np.ndarray:
        """Return the next batch of active sets that occur in at least ``min_overlaps`` lists.

        The result is empty only if no such set remains. Sets already scanned are cleared from
        ``active_mask`` in place, so the caller can clear more and resume the search.
        """
        if not active_mask.any():
            return np.empty(0, np.int64)
        threshold = int(min_overlaps[active_mask].min())
        max_length = self.lengths[list_ids[-1]]
        n_long = min(
            int(threshold / (PROBE_COST * math.log2(max_length) + 1)), threshold - 1
        )
        short_list_ids, long_list_ids = np.split(list_ids, [len(list_ids) - n_long])

        offsets, set_ids = arrays.list_offsets_and_values(
            self.lists.take(short_list_ids)
        )
        active_offsets = arrays.lengths_to_offsets(active_mask[set_ids])[
            offsets
        ].tolist()
        set_ids = set_ids[active_mask[set_ids]].tolist()
        merged = merge_skip(
            [set_ids[a:b] for a, b in pairwise(active_offsets)], threshold - n_long
        )

        batch_size = 2
        while batch := list(islice(merged, batch_size)):
            candidates, overlaps = np.array(batch).T
            probes = long_list_ids[:, None] << 32 | candidates
            hits = (
                self.postings.take(np.searchsorted(self.postings, probes), mode="clip")
                == probes
            )
            active_mask[: candidates[-1] + 1] = False
            matches = candidates[
                overlaps + hits.sum(axis=0) >= min_overlaps[candidates]
            ]
            if len(matches):
                return matches
            batch_size = min(4 * batch_size, 1 + _PROBE_BATCH_SIZE // len(list_ids))
        return np.empty(0, np.int64)
