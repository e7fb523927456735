"""Pure-Python reference implementations of the operators, for small inputs."""

import hashlib
import re
from collections import Counter
from fractions import Fraction

from tests.llm.corpus import Rows


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def windows(items, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def corpus_order(row: tuple) -> tuple:
    return row[0] is None, row[0] or 0, sha256(row[1] or "")


def similarity_groups(
    rows: Rows, threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    """Return (doc_id, shingle count, component id, link count) for each row."""
    doc_words = [whitespace_words(lower(text)) for _, text in rows]
    shingle_sets = [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in doc_words
    ]
    cutoff = Fraction(threshold)

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap * cutoff.denominator >= cutoff.numerator * (
            len(a) + len(b) - overlap
        )

    links = [
        {j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in sorted(range(len(rows)), key=lambda i: corpus_order(rows[i])):
        frontier = {root} - component_ids.keys()
        while frontier:
            component_ids[node := frontier.pop()] = rows[root][0]
            frontier |= links[node] - component_ids.keys()
    return [
        (doc_id, len(shingle_sets[i]), component_ids[i], len(links[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def find_repeated_bytes(rows: Rows, min_length: int = 100) -> dict[tuple, set[int]]:
    """Map each distinct row to the byte offsets covered by previously seen substrings of `min_length` bytes."""
    seen, repeated_offsets = set(), {}
    for row in sorted(set(rows), key=corpus_order):
        data, repeated_offsets[row] = (row[1] or "").encode(), set()
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                repeated_offsets[row].update(range(offset, offset + min_length))
            seen.add(data[offset : offset + min_length])
    return repeated_offsets


def find_contamination(
    text: str | None, items: Rows, width: int = 10, min_containment: str = "1"
) -> tuple[set[int], list[int]]:
    """Return the contaminated word positions in `text` and the ids of the matching benchmark items."""
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    index: dict[tuple, list[int]] = {}
    for size in 1, 2, 3:
        for pos, shingle in enumerate(windows(words, size)):
            index.setdefault(shingle, []).append(pos)
    for item_id, item in (
        (item_id, alphanumeric_words(item)) for item_id, item in items
    ):
        for window in windows(item, min(width, len(item))) if item else []:
            shingles = windows(window, min(3, len(window)))
            votes = Counter(
                pos - offset
                for offset, shingle in enumerate(shingles)
                for pos in index.get(shingle, [])
            )
            for start in (
                start
                for start, count in votes.items()
                if count >= Fraction(min_containment) * len(shingles)
            ):
                hit_positions.update(
                    range(max(start, 0), min(start + len(window), len(words)))
                )
                matched_ids.add(item_id)
    return hit_positions, sorted(matched_ids - {None})
