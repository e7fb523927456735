"""Signature trees over tiles of sets, with a dual-tree traversal that finds all similar pairs between two trees."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from windrow.llm.texts import expand_group_indices

FAN_OUT = 4

_WORD_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Level:
    """The nodes at one height of a tree. The children of node i start at index `FAN_OUT * i` in the level below."""

    in_any: np.ndarray
    in_all: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    weight: np.ndarray

    def __len__(self) -> int:
        return len(self.weight)

    def parents(self) -> "Level":
        child_starts = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.in_any, child_starts),
            np.bitwise_and.reduceat(self.in_all, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
            np.add.reduceat(self.weight, child_starts),
        )


def build_tree(
    bitmaps: np.ndarray, sizes: np.ndarray, weights: np.ndarray, capacity: int
) -> list[Level]:
    """Build a signature tree bottom-up, with enough levels to hold `capacity` leaves."""
    levels = [Level(bitmaps, bitmaps, sizes, sizes, weights)]
    while FAN_OUT ** (len(levels) - 1) < capacity:
        levels.append(levels[-1].parents())
    return levels


def find_similar_node_pairs(
    left_tree: list[Level], right_tree: list[Level], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Traverse two trees top-down and yield, by height, node pairs whose set pairs all meet the Jaccard threshold.

    A node pair is pruned if its overlap upper bound is too low for its smallest sets, and accepted in full if its
    lower bound is high enough for its largest sets. At the leaves, both bounds equal the exact overlap.
    """
    overlap_coef = threshold.numerator + threshold.denominator
    size_coef = threshold.numerator
    left_idx = right_idx = np.zeros(1, np.int64)
    for height in reversed(range(len(left_tree))):
        left = left_tree[height]
        right = right_tree[height]
        is_valid = (left_idx < len(left)) & (right_idx < len(right))
        if left_tree is right_tree:
            is_valid &= left_idx <= right_idx if height else left_idx < right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]

        upper = np.minimum(left.largest[left_idx], right.largest[right_idx])
        upper = np.minimum(
            upper, _count_common_bits(left.in_any, right.in_any, left_idx, right_idx)
        )
        is_candidate = overlap_coef * upper >= size_coef * (
            left.smallest[left_idx] + right.smallest[right_idx]
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]

        lower = (
            _count_common_bits(left.in_all, right.in_all, left_idx, right_idx)
            if height
            else upper[is_candidate]
        )
        is_match = overlap_coef * lower >= size_coef * (
            left.largest[left_idx] + right.largest[right_idx]
        )
        if is_match.any():
            yield height, left_idx[is_match], right_idx[is_match]
        if is_match.all():
            return
        left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left_idx = (FAN_OUT * left_idx[~is_match, None] + left_child).ravel()
        right_idx = (FAN_OUT * right_idx[~is_match, None] + right_child).ravel()


def link_sets(
    tokens: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    tiles: list[np.ndarray],
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster similar sets within one tile, or across two tiles, without materializing the matching pairs.

    Set i has `sizes[i]` elements. The next `counts[i]` entries of `tokens` are those it may share with other sets.
    `tiles` holds set indices. Returns, for each set, the total weight of the sets it matches and the label of its
    connected component.
    """
    bitmaps, first_bits = _build_bitmaps(tokens, counts)
    leaves = [tile[np.lexsort((sizes[tile], first_bits[tile]))] for tile in tiles]
    trees = [
        build_tree(
            bitmaps[set_ids], sizes[set_ids], weights[set_ids], max(map(len, tiles))
        )
        for set_ids in leaves
    ]
    match_weights = np.zeros(len(sizes), np.int64)
    labels = np.arange(len(sizes))
    for height, left, right in find_similar_node_pairs(trees[0], trees[-1], threshold):
        width = FAN_OUT**height
        is_self_pair = (left == right) & (len(trees) == 1)
        for side, other, nodes, matches in (0, -1, left, right), (
            -1,
            0,
            right[~is_self_pair],
            left[~is_self_pair],
        ):
            set_ids, ancestors = leaves[side], np.arange(len(leaves[side])) // width
            added_weights = np.zeros(len(trees[side][height]), np.int64)
            np.add.at(added_weights, nodes, trees[other][height].weight[matches])
            match_weights[set_ids] += added_weights[ancestors]
            has_match = added_weights[ancestors] > 0
            labels = _union_groups(
                labels, set_ids[has_match], set_ids[ancestors[has_match] * width]
            )
        if is_self_pair.any():
            self_matched = leaves[0][
                np.isin(np.arange(len(sizes)) // width, left[is_self_pair])
            ]
            match_weights[self_matched] -= weights[self_matched]
        labels = _union_groups(
            labels, leaves[0][left * width], leaves[-1][right * width]
        )
    return match_weights, labels


def _build_bitmaps(
    tokens: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap of shared tokens and its lowest set bit, which tends to match for similar sets."""
    _, token_idx, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    shared = frequencies > 1
    row = expand_group_indices(counts)[0][shared[token_idx]]
    bit = (np.cumsum(shared) - 1)[token_idx[shared[token_idx]]]
    bitmaps = np.zeros((len(counts), np.count_nonzero(shared) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        row * bitmaps.shape[1] + (bit >> 6),
        np.uint64(1) << (bit & 63).astype(np.uint64),
    )
    first_bits = np.full(len(counts), len(frequencies))
    np.minimum.at(first_bits, row, bit)
    return bitmaps, first_bits


def _count_common_bits(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    n_common = np.empty(len(left_idx), np.int64)
    batch_size = _WORD_BATCH_SIZE // left.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        n_common[batch] = np.bitwise_count(
            left[left_idx[batch]] & right[right_idx[batch]]
        ).sum(axis=1)
    return n_common


def _union_groups(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find with path compression, labeling each set with the lowest index in its component."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
