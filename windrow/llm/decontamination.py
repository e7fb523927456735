"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles and their positions. A passage that meets the containment
threshold must contain at least one of the window's rarest shingles (its *prefix*), so only prefixes are joined to
the document shingles. Candidates that pass the length and position filters are verified word by word against a
passage of the same length as the window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from windrow.llm.columns import ALPHANUMERIC_WORD, join_lookup, let, row_key
from windrow.llm.texts import (
    Texts,
    Words,
    counts_to_offsets,
    slice_batches,
    expand_group_indices,
    sum_by_key,
)
from windrow.operators.skew import lookup_join
from windrow.runtime import broadcast_if_small, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Cap each task's Bloom filter at 2^22 eight-byte cells. Saturation only sends more false positives to the join.
_MAX_FILTER_BITS = 22
_BIT_SHIFTS = (40, 46, 52, 58)
_KEY_SCHEMA = "key STRUCT<doc_id: LONG, digest: BINARY>"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add `n_words`, `hit_spans` and `item_ids` to every document.

    Text is ASCII-lowercased and tokenized into alphanumeric words. A window is `window_words` consecutive words of
    an item in `benchmark` (`item_id`, `text`), or the whole item if it is shorter. A passage matches a window if it
    has at least `min_containment` of its shingles at the same positions; the default requires an exact match.
    `hit_spans` lists the merged spans of matched words as `start` and exclusive `end`, and `item_ids` lists the
    matching items.

    Null and empty texts in either input have no words. Duplicate items count once. Items with a null ID contribute
    to `hit_spans` but not `item_ids`. Duplicate documents get identical results. Existing output columns are
    overwritten. An empty benchmark produces no matches, and empty `docs` produces empty output.
    """
    word_counts, matches = _find_contamination(
        docs, benchmark, window_words, min_containment
    )
    matches_by_doc = matches.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("passages"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    contamination = word_counts.join(matches_by_doc, "key", "left").select(
        "key",
        "n_words",
        coalesce(_merge_spans(col("passages")), array()).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
    return join_lookup(docs, row_key(), contamination)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop documents that match the benchmark, as defined by `with_contamination`. Columns are unchanged."""
    _, matches = _find_contamination(docs, benchmark, window_words, min_containment)
    return join_lookup(
        docs,
        row_key(),
        broadcast_if_small(materialize(matches.select("key").distinct())),
        "anti",
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A size-bounded Bloom filter that discards nearly all non-matching shingles before the shuffle."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        n_shingles, widths = shingles.agg(
            count("*"), collect_set("shingle_words")
        ).first()
        cells = np.zeros(
            1 << min(_MAX_FILTER_BITS, n_shingles.bit_length() + 3), np.uint64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_index = col("shingle").bitwiseAND(len(cells) - 1).alias("cell")
        cell_masks = (
            shingles.groupBy(cell_index)
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(cells, widths)

    def matches(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shingle width, yield the start word indices and hashes of shingles that may be in the filter."""
        for width in self.widths:
            shingles = words.shingles(width)
            cells = self.cells[shingles.view(np.int64) & (len(self.cells) - 1)]
            indices = np.flatnonzero((cells != 0) & (words.remaining() >= width))
            for shift in _BIT_SHIFTS:
                indices = indices[
                    (cells[indices] >> (shingles[indices] >> shift & 63) & 1) == 1
                ]
            yield indices, shingles[indices].view(np.int64)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return document word counts (`n_words`) and matches (`item_id`, `start`, `end`), both keyed by row `key`."""
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "a window needs a word, and the containment must be above 0 and at most 1"
        )
    prefixes = materialize(
        _select_prefix_shingles(
            _build_benchmark_windows(benchmark, window_words), docs, min_containment
        )
    )
    probe_partition = partial(
        _probe_shingles, wanted=_ShingleFilter.of(prefixes), reach=window_words - 1
    )
    schema = f"{_KEY_SCHEMA}, n_words LONG, position LONG, shingle LONG, around ARRAY<BINARY>"
    probes = materialize(
        docs.select(row_key().alias("key"), "text").mapInArrow(probe_partition, schema)
    )

    window_start = col("position") - col("place")
    start = greatest(window_start, lit(0))
    end = least(window_start + size("words"), "n_words")
    min_length = col("needed") + col("shingle_words") - 1
    passage = F.slice("around", window_words - col("place"), size("words"))
    matches = (
        lookup_join(
            probes.filter("shingle IS NOT NULL"), prefixes, "shingle", spread_by="key"
        )
        .filter((col("n_words") >= min_length) & (end - start >= min_length))
        .filter(let(passage, _count_shared_shingles) >= col("needed"))
        .select("key", "item_id", start.alias("start"), end.alias("end"))
    )
    return (
        probes.filter("shingle IS NULL")
        .groupBy("key")
        .agg(F.max("n_words").alias("n_words")),
        matches,
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per sliding window of each item, with its `words`, `shingles` and their width, `shingle_words`."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in slice_batches(batches):
            words = Texts.of(items["text"]).lower().words(ALPHANUMERIC_WORD)
            row_indices, positions = expand_group_indices(
                np.maximum(words.counts - window_words + 1, words.counts > 0)
            )
            starts = words.offsets[row_indices] + positions
            lengths = np.minimum(words.counts[row_indices], window_words)
            widths = np.minimum(lengths, SHINGLE_WORDS)
            for width in np.unique(widths).tolist():
                group_starts = starts[widths == width]
                group_lengths = lengths[widths == width]
                shingles = pa.array(words.shingles(width).view(np.int64))
                yield pa.record_batch(
                    {
                        "item_id": items["item_id"].take(row_indices[widths == width]),
                        "words": _lists(words.strings, group_starts, group_lengths),
                        "shingles": _lists(
                            shingles.take, group_starts, group_lengths - width + 1
                        ),
                        "shingle_words": np.full(len(group_starts), width, np.int32),
                    }
                )

    items = benchmark.select("item_id", "text")
    id_type = items.schema[0].dataType.simpleString()
    schema = f"item_id {id_type}, words ARRAY<BINARY>, shingles ARRAY<LONG>, shingle_words INT"
    return materialize(items.mapInArrow(extract_windows, schema))


def _lists(take_fn, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    list_indices, positions = expand_group_indices(lengths)
    return pa.ListArray.from_arrays(
        counts_to_offsets(lengths), take_fn(pa.array(starts[list_indices] + positions))
    )


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 least frequent shingles in the corpus, where k is the number of allowed mismatches."""
    shingles = windows.select(
        "item_id",
        "words",
        "shingle_words",
        posexplode("shingles").alias("place", "shingle"),
    )
    bloom_filter = _ShingleFilter.of(shingles)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for _, hashes in bloom_filter.matches(
                Texts.of(batch["text"]).lower().words(ALPHANUMERIC_WORD)
            ):
                yield pa.record_batch(
                    list(sum_by_key(hashes)), names=["shingle", "uses"]
                )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "shingle LONG, uses LONG"
    )
    shingle_counts = shingles.join(
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses")),
        "shingle",
        "left",
    )
    by_frequency = sort_array(
        collect_set(struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "place"))
    )
    ranked = shingle_counts.groupBy("item_id", "words", "shingle_words").agg(
        by_frequency.alias("ranked")
    )
    min_overlap = ceil(
        size("ranked") * lit(min_containment).cast("decimal(10,9)")
    ).cast("int")
    prefix = F.slice("ranked", 1, size("ranked") - min_overlap + 1)
    return ranked.select(
        "item_id", "words", "shingle_words", min_overlap.alias("needed"), inline(prefix)
    ).drop("uses")


def _probe_shingles(
    batches: Iterator[pa.RecordBatch], wanted: _ShingleFilter, reach: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate prefix shingle, with `reach` words of context on each side in `around`.

    Also emit one row per document with only `key` and `n_words` populated.
    """
    names = ["key", "n_words", "position", "shingle", "around"]
    chunk_size = math.ceil((1 << 18) / (reach + 1))
    for batch in slice_batches(batches):
        words = Texts.of(batch["text"]).lower().words(ALPHANUMERIC_WORD)
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.list_(pa.binary()))
        ]
        yield pa.record_batch([batch["key"], words.counts, *null_columns], names=names)
        for match_starts, shingles in wanted.matches(words):
            for chunk in (
                slice(offset, offset + chunk_size)
                for offset in range(0, len(match_starts), chunk_size)
            ):
                starts = match_starts[chunk]
                row_indices = np.searchsorted(words.offsets, starts, "right") - 1
                context_indices = starts[:, None] + np.arange(-reach, reach + 1)
                out_of_bounds = (context_indices < words.offsets[row_indices, None]) | (
                    context_indices >= words.offsets[row_indices + 1, None]
                )
                context = words.strings(
                    pa.array(context_indices.ravel(), mask=out_of_bounds.ravel())
                )
                context = pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1) * context_indices.shape[1], context
                )
                columns = [
                    batch["key"].take(row_indices),
                    words.counts[row_indices],
                    starts - words.offsets[row_indices],
                    shingles[chunk],
                    context,
                ]
                yield pa.record_batch(columns, names=names)


def _count_shared_shingles(passage: Column) -> Column:
    """Count the positions where a passage and a window have the same shingle, comparing words rather than hashes."""
    width = col("shingle_words")
    positions = sequence(lit(1), size("words") - width + 1)
    return size(
        F.filter(
            positions,
            lambda pos: F.slice(passage, pos, width) == F.slice("words", pos, width),
        )
    )


def _merge_spans(passages: Column) -> Column:
    def positions_to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            starts,
            ends,
            lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
        )

    word_positions = flatten(
        transform(
            passages, lambda passage: sequence(passage["start"], passage["end"] - 1)
        )
    )
    return let(sort_array(array_distinct(word_positions)), positions_to_spans)
