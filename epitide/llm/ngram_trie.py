"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The levels are the previous word, the word before it, and the next word. ``WILDCARD_ID`` in the
middle level denotes the bigram context. Each level holds:

- ``pointers``: the offset of each parent's children. They are monotonic, so Elias-Fano encoded.
- ``words``: the child ids, each offset by the last value of the preceding context. This makes the
  whole level monotonic too, so finding a child takes one successor search.
- ``codes``: quantised probabilities. A context stores its backoff weight, and a next word stores
  its discounted probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from epitide.llm import arrays, elias_fano

WILDCARD_ID = 0

# The field order matches the order of the trie levels.
KEY_DTYPE = np.dtype(
    [("previous", np.int64), ("earlier", np.int64), ("word", np.int64)]
)

_MIN_LOG10 = -16


def trigram_keys(
    earlier: np.ndarray, previous: np.ndarray, word: np.ndarray
) -> np.ndarray:
    """Combine three id arrays into a structured array of keys that sort in trie order."""
    keys = np.empty(len(word), KEY_DTYPE)
    keys["previous"], keys["earlier"], keys["word"] = previous, earlier, word
    return keys


def bigram_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys with their earlier word replaced by ``WILDCARD_ID``."""
    return trigram_keys(WILDCARD_ID, keys["previous"], keys["word"])


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them.

    Structured arrays sort slowly, so the fields are combined into one order-preserving integer.
    Values are replaced by their dense ranks where that integer would overflow.
    """
    sort_keys = keys["previous"] - keys["previous"].min(initial=2**62)
    for ids in (keys["earlier"], keys["word"]):
        radix = int(ids.max(initial=0)) + 1
        if radix * len(keys) >= 2**63:
            ids = np.unique(ids, return_inverse=True)[1]
            radix = len(keys)
        if radix * (int(sort_keys.max(initial=0)) + 1) >= 2**63:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * radix + ids
    order = np.argsort(sort_keys)
    offsets = arrays.run_offsets(sort_keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = arrays.lengths_to_parent_indices(np.diff(offsets))
    return keys.take(order[offsets[:-1]]), inverse


def _context_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each context's keys, followed by the final end offset."""
    previous = keys["previous"]
    earlier = keys["earlier"]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (previous[1:] != previous[:-1]) | (earlier[1:] != earlier[:-1])
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolated Kneser-Ney smoothing and probability quantisation.

    Attributes:
        discount: Absolute discount subtracted from each observed n-gram count, between 0 and 1.
        strength: Additional pseudocount that each context assigns to the lower-order model.
        bits: Bit width of a code. Codes are evenly spaced in the square root of the negative log
            probability, which gives likely events the finest resolution.
    """

    discount: float = 0.9
    strength: float = 1.0
    bits: int = 8

    def quantise(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the nearest code for each probability."""
        max_code = 2**self.bits - 1
        scaled = np.sqrt((np.log10(probabilities) / _MIN_LOG10).clip(0, 1)) * max_code
        return scaled.round().astype(np.min_scalar_type(max_code))

    def codebook(self) -> np.ndarray:
        """Return the probability that each code represents."""
        return 10 ** (_MIN_LOG10 * np.linspace(0, 1, 2**self.bits) ** 2)


def build_trie(keys: np.ndarray, counts: np.ndarray, smoothing: Smoothing) -> pa.Buffer:
    """Build a trie from sorted distinct keys, as an Arrow IPC file with one row per level."""
    context_offsets = _context_offsets(keys)
    totals = np.add.reduceat(counts, context_offsets[:-1]) + smoothing.strength
    discounted_probs = (counts - smoothing.discount) / np.repeat(
        totals, np.diff(context_offsets)
    )
    backoff_weights = (
        smoothing.strength + smoothing.discount * np.diff(context_offsets)
    ) / totals

    contexts = keys.take(context_offsets[:-1])
    root_offsets = arrays.run_offsets(contexts["previous"])
    roots = contexts["previous"][root_offsets[:-1]]
    levels = []
    for pointers, ids, probabilities in (
        (context_offsets, keys["word"], discounted_probs),
        (root_offsets, contexts["earlier"], backoff_weights),
        (arrays.run_offsets(np.zeros_like(roots)), roots, np.empty(0)),
    ):
        shifted_ids = ids + 1
        bases = arrays.lengths_to_offsets(shifted_ids[pointers[1:] - 1])[:-1]
        words = np.append(0, np.repeat(bases, np.diff(pointers)) + shifted_ids)
        level = {
            "pointers": elias_fano.encode(pointers),
            "words": elias_fano.encode(words),
        }
        levels.append(level | {"codes": smoothing.quantise(probabilities).tobytes()})

    table = pa.Table.from_pylist(levels[::-1])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


class _TrieLevel:
    def __init__(self, levels: pa.Table, depth: int, smoothing: Smoothing) -> None:
        self.pointers = elias_fano.EliasFano(levels["pointers"][depth].as_buffer())
        self.words = elias_fano.EliasFano(levels["words"][depth].as_buffer())
        self.codebook = smoothing.codebook()
        code_type = np.min_scalar_type(len(self.codebook) - 1)
        self.codes = np.frombuffer(levels["codes"][depth].as_buffer(), code_type)

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, id) pair. -1 marks a missing parent or child."""
        nodes = np.full(len(ids), -1)
        valid = np.flatnonzero((parents >= 0) & (parents + 1 < self.pointers.count))
        offsets = arrays.run_offsets(parents[valid])
        parent = parents[valid[offsets[:-1]]]
        base = np.repeat(self.words[self.pointers[parent]], np.diff(offsets))
        end = np.repeat(self.pointers[parent + 1], np.diff(offsets))
        positions, is_equal = self.words.successor(base + ids[valid] + 1)
        nodes[valid] = np.where(is_equal & (positions <= end), positions - 1, -1)
        return nodes

    def probabilities(self, nodes: np.ndarray, missing: float) -> np.ndarray:
        """Return the stored probability of each node, or ``missing`` where the node is -1."""
        values = np.full(len(nodes), missing)
        values[nodes >= 0] = self.codebook[self.codes[nodes[nodes >= 0]]]
        return values


class NgramTrie:
    """Zero-copy reader for a trie serialized by :func:`build_trie`."""

    def __init__(self, buffer: pa.Buffer, smoothing: Smoothing) -> None:
        levels = pa.ipc.open_file(buffer).read_all()
        self.previous, self.earlier, self.next = (
            _TrieLevel(levels, n, smoothing) for n in range(3)
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each sorted key's probability, interpolated with its lower-order probability."""
        offsets = _context_offsets(keys)
        contexts = keys.take(offsets[:-1])
        roots = self.previous.find(
            np.zeros(len(contexts), np.int64), contexts["previous"]
        )
        nodes = np.repeat(
            self.earlier.find(roots, contexts["earlier"]), np.diff(offsets)
        )
        discounted_probs = self.next.probabilities(
            self.next.find(nodes, keys["word"]), missing=0.0
        )
        return (
            discounted_probs
            + self.earlier.probabilities(nodes, missing=1.0) * lower_order_probs
        )
