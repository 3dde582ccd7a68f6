"""Jaccard similarity join of two bounded lists of globally ordered sets, using a prefix tree."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from civicspark.llm import arrays


@dataclass(frozen=True)
class OrderedSets:
    """Sets stored as ascending runs of non-negative ``tokens``. ``sizes`` also counts elements unique to each set."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


def find_similar_probes(
    stored: OrderedSets, probes: OrderedSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (stored index, probe indices) for each ``stored`` set with ``probes`` at or above ``threshold`` similarity.

    The stored sets are sorted into a compressed trie, where each node is a range of sets with a common prefix. All
    probes traverse it together, so the overlap with a prefix is computed once for the whole subtree. A probe is pruned
    from a subtree as soon as too few tokens remain on either side to reach the required overlap.
    """
    paths = np.split(stored.tokens, stored.offsets[1:-1])
    order = sorted(
        range(len(paths)), key=lambda index: paths[index].astype(">i8").tobytes()
    )
    lcp_lengths = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)]
    )
    lengths = np.diff(stored.offsets)[order]
    sizes = stored.sizes[order]
    probe_index = _ProbeIndex(probes)
    bits = probe_index.bits_of(stored.tokens)
    # overlap / (a + b - overlap) >= threshold is equivalent to overlap >= overlap_ratio * (a + b).
    overlap_ratio = threshold / (1 + threshold)

    stack = [
        (
            0,
            len(order),
            0,
            np.arange(len(probes.sizes)),
            np.zeros(len(probes.sizes), np.int64),
        )
    ]
    while stack:
        low, high, parent_depth, candidates, overlap = stack.pop()
        depth = lcp_lengths[low : high - 1].min() if high - low > 1 else lengths[low]
        remaining = lengths[low:high].max() - depth
        if depth > parent_depth:
            start = stored.offsets[order[low]]
            overlap = overlap + probe_index.overlap(
                bits[start + parent_depth : start + depth], candidates
            )
            if remaining:
                remaining = np.minimum(
                    remaining,
                    probe_index.count_after(
                        stored.tokens[start + depth - 1], candidates
                    ),
                )
        scaled_min_overlap = overlap_ratio.numerator * (
            probes.sizes[candidates] + sizes[low:high].min()
        )
        can_match = (
            overlap_ratio.denominator * (overlap + remaining) >= scaled_min_overlap
        )
        candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates) and high - low == 1:
            yield order[low], candidates
        elif len(candidates):
            split_points = (
                low + 1 + np.flatnonzero(lcp_lengths[low : high - 1] == depth)
            )
            stack += [
                (first, last, depth, candidates, overlap)
                for first, last in pairwise([low, *split_points, high])
            ]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    return np.append(a[: len(b)] != b[: len(a)], True).argmax()


class _ProbeIndex:
    """Bitset index of the probes. Bits are assigned in first-seen order, so each set spans few 64-bit words."""

    def __init__(self, probes: OrderedSets):
        self._vocabulary, bits = arrays.factorize(probes.tokens)
        probe_ids = arrays.offsets_to_row_indices(probes.offsets)
        self._words = np.zeros(
            (len(self._vocabulary) // 64 + 1, len(probes.sizes)), np.uint64
        )
        np.bitwise_or.at(self._words, (bits >> 6, probe_ids), _bit_mask(bits))
        self._ascending = np.sort(self._vocabulary)
        self._ends = probes.offsets[1:]
        self._places = probe_ids * len(self._ascending) + np.searchsorted(
            self._ascending, probes.tokens
        )

    def bits_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's bit position. Unknown tokens all map to a bit that is unset in every probe."""
        return arrays.index_of(tokens, self._vocabulary)

    def overlap(self, bits: np.ndarray, probe_ids: np.ndarray) -> np.ndarray:
        bits = np.sort(bits)
        run_starts = arrays.run_offsets(bits >> 6)[:-1]
        masks = np.bitwise_or.reduceat(_bit_mask(bits), run_starts)
        return np.bitwise_count(
            self._words[bits[run_starts, None] >> 6, probe_ids] & masks[:, None]
        ).sum(0, np.int64)

    def count_after(self, token: int, probe_ids: np.ndarray) -> np.ndarray:
        """Count the tokens in each probe that follow ``token`` in the global order."""
        rank = np.searchsorted(self._ascending, token, "right")
        return self._ends[probe_ids] - np.searchsorted(
            self._places, probe_ids * len(self._ascending) + rank
        )


def _bit_mask(bits: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (bits & 63).astype(np.uint64)
