"""An incremental string index of size-tiered suffix arrays (the logarithmic method of Bentley and Saxe, 1980)."""

from dataclasses import dataclass

import numpy as np

_SCAN_STEP = 2048


@dataclass(frozen=True)
class SuffixArray:
    """Suffix positions in `text`, sorted and deduplicated by key. A suffix's key is its first `depth` bytes."""

    text: bytes
    starts: np.ndarray
    depth: int

    @classmethod
    def build(cls, text: bytes, starts: np.ndarray, depth: int) -> "SuffixArray":
        """Sort the suffixes at the given ascending positions, keeping the first occurrence of each key."""
        keys = cls(text, starts, depth).heads(0, len(starts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_first = np.ones(len(starts), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        return cls(text, starts[order[is_first]], depth)

    def __len__(self) -> int:
        return len(self.starts)

    def heads(self, rank: int, count: int) -> np.ndarray:
        """Return the first `depth` bytes of up to `count` suffixes, starting at `rank`."""
        windows = np.ndarray(
            len(self.text) - self.depth + 1, f"S{self.depth}", self.text, strides=(1,)
        )
        return windows[self.starts[rank : rank + count]]

    def scan(self, other: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion rank and a match flag for each suffix of `other`, using a single merge scan."""
        ranks = np.full(len(other), len(self))
        is_match = np.zeros(len(other), bool)
        pos = other_pos = 0
        while pos < len(self) and other_pos < len(other):
            keys = self.heads(pos, _SCAN_STEP)
            other_keys = other.heads(other_pos, _SCAN_STEP)
            probe_keys = other_keys[
                : np.searchsorted(other_keys, keys[-1:], "right")[0]
            ]
            insert_idx = np.searchsorted(keys, probe_keys)
            probe_slice = slice(other_pos, other_pos + len(probe_keys))
            ranks[probe_slice], is_match[probe_slice] = (
                pos + insert_idx,
                keys[insert_idx] == probe_keys,
            )
            pos += len(keys) if len(probe_keys) < len(other_keys) else insert_idx[-1]
            other_pos = probe_slice.stop
        return ranks, is_match

    def without(self, other: "SuffixArray") -> "SuffixArray":
        """Return the suffixes that have no matching key in `other`."""
        return SuffixArray(self.text, self.starts[~other.scan(self)[1]], self.depth)

    def merge(self, other: "SuffixArray") -> "SuffixArray":
        """Merge both arrays into one over the concatenated texts, without re-sorting."""
        starts = np.insert(
            self.starts, self.scan(other)[0], other.starts + len(self.text)
        )
        return SuffixArray(self.text + other.text, starts, self.depth)


class TieredSuffixIndex:
    """An index of the distinct `depth`-byte strings seen so far, with at most one suffix array per size tier.

    Tiers are powers of two, so a batch is scanned against O(log n) levels and a suffix is merged O(log n) times.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[SuffixArray] = []

    def add(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Index the substrings at the given ascending positions and return a mask of those already seen."""
        new_level = SuffixArray.build(text, starts, self.depth)
        for level in self.levels:
            new_level = new_level.without(level)
        is_duplicate = np.ones(len(text), bool)
        is_duplicate[new_level.starts] = False
        if len(new_level):
            while (
                self.levels
                and len(self.levels[-1]).bit_length() <= len(new_level).bit_length()
            ):
                new_level = self.levels.pop().merge(new_level)
            self.levels.append(new_level)
        return is_duplicate[starts]
