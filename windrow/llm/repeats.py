"""Remove long repeated substrings from a corpus using tiered suffix arrays.

A *window* is a substring of `min_length` bytes. The corpus suffixes are sharded so that identical windows always
land in the same shard. Each shard is processed in corpus order, in batches: a suffix array is built for each
batch, merge-scanned against the shard's index, and then added to that index (see `suffix_levels`).

A window is sharded by its *anchor* (minimizer), the position within it whose bytes have the smallest hash.
Adjacent windows usually share an anchor, so they are shuffled together as one chunk of text (the `piece` column).
Windows whose anchor occurs only once in the corpus cannot be duplicates and skip the shuffle.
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
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from windrow.llm.blocks import CorpusCounts, TextBlocks
from windrow.llm.columns import (
    join_lookup,
    let,
    row_key,
    temp_column_name,
    text_or_empty,
)
from windrow.llm.suffix_levels import TieredSuffixIndex
from windrow.llm.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Texts,
    sliding_uint64,
    hash_ranges,
    run_starts,
    iter_runs,
    expand_group_indices,
)
from windrow.runtime import materialize, get_parallelism

MIN_LENGTH = 100
BATCH_CHUNKS = 1024

_SHARD_BYTES = 1 << 20
_WINDOW_BATCH_SIZE = 1 << 16
# To limit skew, windows around an anchor with at least this many occurrences are spread over shards in small chunks.
_HOT_ANCHOR_THRESHOLD = 1024
_HOT_CHUNK_WINDOWS = 8
_RANGES_SCHEMA = "doc_id LONG, digest BINARY, start LONG, n_windows LONG"


def with_repeated_spans(
    docs: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    batch_pieces: int = BATCH_CHUNKS,
    output: str = "repeated_spans",
) -> DataFrame:
    """Add a column of the maximal UTF-8 byte spans (`start`, exclusive `end`) that duplicate earlier text.

    A byte is in a span if it is covered by a substring of `min_length` bytes that also occurs in a document with a
    smaller id, or starts earlier in the same document. Matches may overlap but never cross documents. The result
    is exact: hashes only route the bytes, which are then compared directly. `batch_pieces` does not affect it.

    Null, empty and short texts have no spans. Duplicate rows count as one document and get the same spans. Null
    ids sort last, and different texts with the same id are ordered by digest. An existing `output` column is
    overwritten, and empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("a repeat is at least one byte long")
    blocks = TextBlocks(docs)
    chunker = _ContentDefinedChunker(min_length)
    n_shards = max(
        math.ceil(blocks.n_bytes / _SHARD_BYTES), 4 * get_parallelism(docs.sparkSession)
    )
    chunks_df = blocks.map_with_counts(
        lambda block: (chunker.keys(Texts.of(block["text"])), None),
        partial(_cut_pieces, anchors=chunker, n_shards=n_shards),
        f"{_RANGES_SCHEMA}, shard LONG, piece BINARY",
        min_count=2,
        exact=False,
    )
    repeated_df = (
        chunks_df.repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_last("doc_id"), "digest", "start")
        .mapInArrow(
            partial(_search_shards, min_length=min_length, batch_pieces=batch_pieces),
            _RANGES_SCHEMA,
        )
    )
    byte_span = struct(
        "start", (col("start") + col("n_windows") + min_length - 1).alias("end")
    )
    spans = let(
        sort_array(collect_list(when(col("n_windows") > 0, byte_span))), _merge_spans
    )
    spans_df = repeated_df.groupBy(row_key(digest=col("digest")).alias("key")).agg(
        spans.alias(output)
    )

    # Only the first document with each distinct text was searched. Its exact duplicates get one full-text span.
    n_bytes = octet_length(text_or_empty()).cast("long")
    full_span = array(struct(lit(0).cast("long").alias("start"), n_bytes.alias("end")))
    duplicate_spans = when(n_bytes >= min_length, full_span).otherwise(array())
    return join_lookup(docs, row_key(), materialize(spans_df)).withColumn(
        output, coalesce(output, duplicate_spans)
    )


def remove_repeats(docs: DataFrame, *, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from `text`, including any partially covered characters.

    All rows and other columns are preserved. Texts without repeated spans, including nulls, are unchanged.
    """
    spans_col = temp_column_name()
    deduped_text = when(
        size(spans_col) > 0,
        _remove_spans(col(spans_col), whole_characters=True).cast("string"),
    )
    spans_df = with_repeated_spans(docs, min_length=min_length, output=spans_col)
    return spans_df.withColumn("text", coalesce(deduped_text, "text")).drop(spans_col)


def remaining_bytes(spans: Column) -> Column:
    """Return the bytes of `text` outside the spans. Spans can split a character, so this may not be valid UTF-8."""
    return _remove_spans(spans, whole_characters=False)


@dataclass(frozen=True)
class _Pieces:
    """Chunks of consecutive windows in [`start`, `end`), each with its shared anchor and hashed shard key."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Pieces":
        return _Pieces(
            self.start[index], self.end[index], self.anchor[index], self.key[index]
        )


@dataclass(frozen=True)
class _ContentDefinedChunker:
    """Groups windows into chunks based only on their content, so identical windows get the same key."""

    window: int

    @property
    def key_bytes(self) -> int:
        return max(1, self.window // 3)

    def keys(self, texts: Texts) -> np.ndarray:
        return np.concatenate(
            [np.empty(0, np.uint64), *(chunks.key for _, _, chunks in self.scan(texts))]
        )

    def scan(self, texts: Texts) -> Iterator[tuple[int, bytes, _Pieces]]:
        """Yield the base offset, bytes and chunks of each batch of windows. Chunk positions are batch-relative."""
        for base in range(0, len(texts.data) - self.window + 1, _WINDOW_BATCH_SIZE):
            data = texts.data[base : base + _WINDOW_BATCH_SIZE + self.window - 1]
            offsets = texts.offsets - base
            anchors = self._of_each_window(data)
            start = run_starts(anchors)
            anchor = anchors[start].astype(np.int64)
            end = np.append(start[1:], len(anchors))
            row = np.searchsorted(offsets, anchor, "right") - 1
            start = np.maximum(start, offsets[row])
            end = np.minimum(end, offsets[row + 1] - self.window + 1)
            keys = hash_ranges(data, anchor, np.full(len(anchor), self.key_bytes))
            yield base, data, _Pieces(start, end, anchor, keys)[start < end]

    def split(self, data: bytes, chunks: _Pieces, is_hot: np.ndarray) -> _Pieces:
        """Split hot chunks at fixed offsets from their anchor and rekey each part by the bytes its windows share."""
        width = min(_HOT_CHUNK_WINDOWS, self.key_bytes)
        max_bucket = (chunks.anchor - chunks.start) // width
        min_bucket = (chunks.anchor - chunks.end + 1) // width
        chunk_idx, part_idx = expand_group_indices(
            np.where(is_hot, max_bucket - min_bucket + 1, 1)
        )
        parts = chunks[chunk_idx]
        hot_idx = np.flatnonzero(is_hot[chunk_idx])
        last_window = (parts.anchor - (max_bucket[chunk_idx] - part_idx) * width)[
            hot_idx
        ]
        parts.start[hot_idx] = np.maximum(parts.start[hot_idx], last_window - width + 1)
        parts.end[hot_idx] = np.minimum(parts.end[hot_idx], last_window + 1)
        parts.key[hot_idx] = hash_ranges(
            data, last_window, np.full(len(hot_idx), self.window - width + 1)
        )
        return parts

    def _of_each_window(self, data: bytes) -> np.ndarray:
        """Return each window's anchor, using a sliding minimum over hashes with their position in the low 32 bits."""
        prefixes = (
            sliding_uint64(data)[: len(data) - self.key_bytes + 1]
            & LOW_BYTE_MASKS[min(8, self.key_bytes)]
        )
        min_hashes = (prefixes * GOLDEN_GAMMA & ~LOW_BYTE_MASKS[4]) | np.arange(
            len(prefixes), dtype=np.uint64
        )
        n_covered = 1
        n_positions = self.window - self.key_bytes + 1
        while step := min(n_covered, n_positions - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered += step
        return min_hashes.astype(np.uint32)


def _cut_pieces(
    block: pa.Table,
    counts: CorpusCounts,
    anchors: _ContentDefinedChunker,
    n_shards: int,
) -> pa.Table:
    """Return the chunks of a block that may contain a repeated window.

    Chunks are deduplicated within the block: later occurrences are emitted as ranges of repeated windows, without
    their bytes. Every text also gets an empty range so that it has a row in the final result.
    """
    texts = Texts.of(block["text"])
    first_seen: dict[bytes, tuple[int, int]] = {}
    ranges = [
        (np.arange(len(texts)), texts.offsets[:-1], np.zeros(len(texts), np.int64))
    ]
    for base, data, chunks in anchors.scan(texts):
        key_counts = counts.of(chunks.key)
        chunks = anchors.split(
            data,
            chunks[key_counts > 0],
            key_counts[key_counts > 0] >= _HOT_ANCHOR_THRESHOLD,
        )
        is_duplicate = np.zeros(len(chunks.key), bool)
        for i, (start, end, key) in enumerate(
            zip(chunks.start.tolist(), chunks.end.tolist(), chunks.key.tolist())
        ):
            location = base + start, key % n_shards
            is_duplicate[i] = (
                first_seen.setdefault(data[start : end + anchors.window - 1], location)
                is not location
            )
        chunk_idx, location = expand_group_indices(
            (chunks.end - chunks.start)[is_duplicate]
        )
        ranges.append(
            _window_ranges(
                base + chunks.start[is_duplicate][chunk_idx] + location, texts.offsets
            )
        )

    def build_table(
        row: np.ndarray,
        start: np.ndarray,
        n_windows: np.ndarray,
        shard: np.ndarray,
        chunk: pa.Array,
    ):
        id_cols = {name: block[name].take(row) for name in ("doc_id", "digest")}
        return pa.table(
            id_cols
            | dict(
                start=start - texts.offsets[row],
                n_windows=n_windows,
                shard=shard,
                piece=chunk,
            )
        )

    row, start, n_windows = map(np.concatenate, zip(*ranges))
    default_shard = (
        np.frombuffer(Texts.of(block["digest"]).data, np.int64)[::2] % n_shards
    )
    known = build_table(
        row, start, n_windows, default_shard[row], pa.nulls(len(row), pa.binary())
    )
    start, shard = np.array(list(first_seen.values()), np.int64).reshape(-1, 2).T
    n_windows = np.fromiter(map(len, first_seen), np.int64) - anchors.window + 1
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return pa.concat_tables(
        [
            known,
            build_table(
                row, start, n_windows, shard, pa.array(list(first_seen), pa.binary())
            ),
        ]
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_length: int, batch_pieces: int
) -> Iterator[pa.RecordBatch]:
    """Stream chunks, sorted by shard and corpus position, through one suffix index per shard."""
    current_shard, suffix_index = None, None
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).drop_columns(["shard", "piece"])
        batch = batch.filter(batch["piece"].is_valid())
        shards = batch["shard"].to_numpy()
        for start, end in iter_runs(shards):
            if shards[start] != current_shard:
                current_shard = shards[start]
                suffix_index = TieredSuffixIndex(min_length)
            for offset in range(start, end, batch_pieces):
                yield _find_repeated_windows(
                    batch.slice(offset, min(batch_pieces, end - offset)), suffix_index
                )


def _find_repeated_windows(
    batch: pa.RecordBatch, suffix_index: TieredSuffixIndex
) -> pa.RecordBatch:
    chunks = Texts.of(batch["piece"])
    chunk_idx, window_idx = expand_group_indices(batch["n_windows"].to_numpy())
    windows = chunks.offsets[chunk_idx] + window_idx
    row, start, n_windows = _window_ranges(
        windows[suffix_index.add(chunks.data, windows)], chunks.offsets
    )
    start += batch["start"].to_numpy()[row] - chunks.offsets[row]
    id_cols = {name: batch[name].take(row) for name in ("doc_id", "digest")}
    return pa.record_batch(id_cols | {"start": start, "n_windows": n_windows})


def _window_ranges(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and length of each run of consecutive positions within a text."""
    row = np.searchsorted(offsets, positions, "right") - 1
    start_idx = run_starts(positions - np.arange(len(positions)) + row)
    return (
        row[start_idx],
        positions[start_idx],
        np.diff(start_idx, append=len(positions)),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    closing = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        opening,
        closing,
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    def concat_remaining_bytes(data: Column) -> Column:
        def align(pos: Column, step: int) -> Column:
            """Move to the nearest UTF-8 character boundary in direction `step`, if `whole_characters` is set."""
            boundary = pos + 3 * step
            for candidate in pos + 2 * step, pos + step, pos:
                is_continuation = substring(data, candidate + 1, 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )
                boundary = when(is_continuation, boundary).otherwise(candidate)
            return boundary if whole_characters else pos

        starts = transform(
            array_prepend(spans["end"].cast("array<int>"), 0), lambda x: align(x, 1)
        )
        ends = transform(
            array_append(spans["start"].cast("array<int>"), length(data)),
            lambda x: align(x, -1),
        )
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return let(text_or_empty().cast("binary"), concat_remaining_bytes)
