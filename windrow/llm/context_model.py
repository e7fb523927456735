"""Spark training and scoring for a byte-level language model using online logistic context mixing (`mixer`).

Training counts every event (a byte and its preceding context) in three steps, independent of input partitioning:

1. Aggregate identical events across the corpus, producing far fewer rows than there are bytes.
2. Aggregate their bit counts into a table with one row per observed context.
3. Train one online mixer per shard of events, then average the mixers. Each event is predicted from
   leave-one-out counts to simulate unseen text.

The counts table grows with the corpus, so it is never collected: each shard is joined to only the rows it needs.
Scoring computes the cost of each distinct event the same way, then maps the costs back to the texts via `blocks`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from windrow.llm.blocks import TextBlocks, ValueLookup
from windrow.llm.columns import join_skewed_lookup, text_digest, text_or_empty
from windrow.llm.mixer import Contexts, Mixer, log_odds_and_evidence
from windrow.llm.texts import (
    Texts,
    sliding_uint64,
    run_starts,
    mix64,
    slice_batches,
    sum_by_key,
    segment_sums,
)
from windrow.runtime import materialize, get_parallelism, release

MAX_ORDER = 4

# Start and end sentinels for each text. Neither byte occurs in valid UTF-8.
_BEFORE, _END = b"\xfe", b"\xff"
_SLICE_BYTES = 3 << 20
_ROW_BITS = 16
_MAX_BUFFERED_EVENTS = 1 << 20
_PREDICTION_BATCH_SIZE = 2048
_SHARD_EVENTS = 1 << 18
_STEPS_PER_SHARD = 1024
_SCORING_SHARD_EVENTS = 1 << 16
_LOOKUP_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class ContextModel:
    """A trained mixer and its `counts`, a materialized table of the `zeros` and `ones` seen after each `context`."""

    contexts: Contexts
    counts: DataFrame
    mixer: Mixer

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the cost in bits of encoding each event's byte. Collects only the counts these events need."""
        context_keys = pa.table(
            {"context": _distinct_context_keys(events, self.contexts)}
        )
        matched_counts = self.counts.join(
            self.counts.sparkSession.createDataFrame(context_keys), "context", "semi"
        )
        return _compute_costs(
            events, self.contexts, _BitCounts(matched_counts.toArrow()), self.mixer
        )


def train_context_model(docs: DataFrame, *, max_order: int = MAX_ORDER) -> ContextModel:
    """Train on the full ASCII-lowercased `text` of every row, using contexts of up to `max_order` bytes.

    Counts are kept for every context, however rare, in a table that persists until the application ends. Unseen
    contexts contribute no evidence, so prediction backs off to shorter ones. Nulls are treated as empty strings,
    and rows are not deduplicated. A model trained on empty input assigns eight bits to every byte.
    """
    if not 0 <= max_order <= 5:
        raise ValueError("contexts have at most five bytes")
    events = _count_events(docs, max_order)
    contexts = Contexts(max_order)
    counts = _count_bits(events, contexts)
    mixer = _train_mixer(events, contexts, counts)
    release(events)
    return ContextModel(contexts, counts, mixer)


def with_code_length(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add `bits` (the negative log2 probability of the full text and its end sentinel) and `bits_per_byte`.

    The end sentinel counts as one byte, and is the only byte scored for null and empty texts. Scoring never updates
    the model, so duplicate rows get identical results. Existing output columns are overwritten. Empty input
    produces empty output.
    """
    return join_skewed_lookup(
        docs, text_digest(), code_lengths(docs, model), spread_by="doc_id"
    )


def code_lengths(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Compute the `with_code_length` columns for each distinct text, with its digest as `key`."""
    max_order = model.contexts.max_order

    def extract_event_keys(block: pa.Table) -> tuple[np.ndarray, None]:
        batches = slice_batches(block["text"].chunks, max_bytes=_SLICE_BYTES)
        distinct_events = [
            _sort_and_deduplicate(events)
            for texts in batches
            for events, _ in _iter_event_batches(texts, max_order)
        ]
        return mix64(np.concatenate(distinct_events)), None

    def sum_event_costs(texts: pa.Array, lookup_costs: ValueLookup) -> np.ndarray:
        total_bits = np.zeros(len(texts))
        for events, row_indices in _iter_event_batches(texts, max_order):
            events <<= _ROW_BITS
            events |= row_indices
            events.sort()
            row_indices = events.astype(np.uint16)
            events >>= _ROW_BITS
            starts = run_starts(events)
            costs = np.repeat(
                lookup_costs(mix64(events[starts])), np.diff(starts, append=len(events))
            )
            total_bits += np.bincount(row_indices, costs, len(texts))
        return total_bits

    def score_block(block: pa.Table, lookup_costs: ValueLookup) -> pa.Table:
        batches = slice_batches(block["text"].chunks, max_bytes=_SLICE_BYTES)
        bits = np.concatenate(
            [sum_event_costs(texts, lookup_costs) for texts in batches]
        )
        n_events = pc.binary_length(block["text"]).to_numpy() + 1
        return pa.table(
            {"key": block["digest"], "bits": bits, "bits_per_byte": bits / n_events}
        )

    events = _count_events(docs, max_order)
    costs = _event_costs(events.select("event"), model)
    schema = "key BINARY, bits DOUBLE, bits_per_byte DOUBLE"
    lengths = materialize(
        TextBlocks(docs).map_with_values(extract_event_keys, costs, score_block, schema)
    )
    release(events, costs)
    return lengths


class _BitCounts:
    """An in-memory lookup over a subset of a model's bit counts. Missing contexts have counts of zero."""

    def __init__(self, rows: pa.Table):
        order = np.argsort(rows["context"].to_numpy())
        self._keys = np.append(
            rows["context"].to_numpy()[order], np.iinfo(np.int64).max
        )
        self._zeros, self._ones = (
            np.append(rows[name].to_numpy()[order], 0) for name in ("zeros", "ones")
        )

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self._keys, keys)
        is_present = self._keys[indices] == keys
        return self._zeros[indices] * is_present, self._ones[indices] * is_present


def _iter_event_batches(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of events and their row indices, with one event per byte and per end sentinel."""
    prefix, suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (7 * _BEFORE, _END, b"")
    )
    padded = Texts.of(
        pc.binary_join_element_wise(
            prefix, Texts.of(texts).lower().to_arrow(), suffix, separator
        )
    )
    windows = sliding_uint64(padded.data + 7 * _BEFORE)
    for chunk in _parts(len(padded.data), 2 * _SLICE_BYTES):
        row_indices = np.repeat(
            np.arange(len(padded), dtype=np.uint16),
            np.diff(padded.offsets.clip(chunk.start, chunk.stop)),
        )
        is_event = windows[chunk] >> 56 != ord(_BEFORE)
        yield windows[chunk][is_event] >> 8 * (7 - max_order), row_indices[is_event]


def _count_events(docs: DataFrame, max_order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = empty_buffer = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            for events, _ in _iter_event_batches(batch["text"], max_order):
                buffer = sum_by_key(
                    *map(np.concatenate, zip(buffer, sum_by_key(events.view(np.int64))))
                )
                if len(buffer[0]) > _MAX_BUFFERED_EVENTS:
                    yield pa.record_batch(list(buffer), names=["event", "n"])
                    buffer = empty_buffer
        yield pa.record_batch(list(buffer), names=["event", "n"])

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "event LONG, n LONG"
    )
    by_event = partial_counts.repartition(
        get_parallelism(docs.sparkSession), "event"
    ).groupBy("event")
    return materialize(by_event.agg(F.sum("n").alias("n")))


def _count_bits(events: DataFrame, contexts: Contexts) -> DataFrame:
    """Count the zero and one bits that follow each context."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _parts(len(batch), _LOOKUP_BATCH_SIZE):
                bits, _, keys = contexts.locate(
                    batch["event"][chunk].to_numpy().view(np.uint64)
                )
                weights = np.broadcast_to(
                    batch["n"][chunk].to_numpy()[:, None], keys.shape
                )
                packed_keys, counts = sum_by_key(
                    (2 * keys + bits).ravel(), weights.ravel()
                )
                offsets = np.append(run_starts(packed_keys >> 1), len(packed_keys))
                zeros, ones = (
                    segment_sums(counts * (packed_keys & 1 == bit), offsets)
                    for bit in (0, 1)
                )
                yield pa.record_batch(
                    {
                        "context": packed_keys[offsets[:-1]] >> 1,
                        "zeros": zeros,
                        "ones": ones,
                    }
                )

    by_context = events.mapInArrow(
        count_partition, "context LONG, zeros LONG, ones LONG"
    ).groupBy("context")
    return materialize(
        by_context.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    )


def _train_mixer(events: DataFrame, contexts: Contexts, counts: DataFrame) -> Mixer:
    def train_shard(shard: pa.Table, bit_counts: _BitCounts) -> pa.Table:
        shard_mixer = Mixer(contexts.max_order + 1)
        shard = shard.sort_by("order")
        shard_events = shard["event"].to_numpy().view(np.uint64)
        weights = shard["n"].to_numpy()
        for chunk in _parts(
            len(shard_events), len(shard_events) // _STEPS_PER_SHARD + 1
        ):
            bits, known_bits, keys = contexts.locate(shard_events[chunk])
            zeros, ones = bit_counts.of(keys)
            shard_mixer.learn(
                bits,
                known_bits,
                *log_odds_and_evidence(zeros - (1 - bits), ones - bits),
                weights[chunk]
            )
        updated = np.flatnonzero(shard_mixer.uses)
        return pa.table(
            {
                "parameter": updated,
                "value": shard_mixer.parameters[updated],
                "uses": shard_mixer.uses[updated],
            }
        )

    shard_params = _map_shards(
        events,
        _SHARD_EVENTS,
        contexts,
        counts,
        train_shard,
        "parameter LONG, value FLOAT, uses DOUBLE",
    )
    mixer = Mixer(contexts.max_order + 1)
    for parameter, value in (
        shard_params.groupBy("parameter")
        .agg(expr("sum(value * uses) / sum(uses)"))
        .collect()
    ):
        mixer.parameters[parameter] = value
    release(shard_params)
    return mixer


def _event_costs(events: DataFrame, model: ContextModel) -> DataFrame:
    """Build a lookup table from each event's collision-free hash (`key`) to its cost in bits (`value`)."""
    contexts, mixer = model.contexts, model.mixer

    def score_shard(shard: pa.Table, bit_counts: _BitCounts) -> pa.Table:
        shard_events = shard["event"].to_numpy().view(np.uint64)
        return pa.table(
            {
                "key": mix64(shard_events).view(np.int64),
                "value": _compute_costs(shard_events, contexts, bit_counts, mixer),
            }
        )

    return _map_shards(
        events,
        _SCORING_SHARD_EVENTS,
        contexts,
        model.counts,
        score_shard,
        "key LONG, value DOUBLE",
    )


def _map_shards(
    events: DataFrame,
    events_per_shard: int,
    contexts: Contexts,
    counts: DataFrame,
    shard_fn: Callable[[pa.Table, _BitCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition distinct events, apply `shard_fn` to each shard and its bit counts, and materialize the result.

    Context keys are deduplicated per shard, so even a context shared by all events joins to only one row per shard.
    """

    def extract_context_keys(shard: pa.Table) -> pa.Table:
        keys = _distinct_context_keys(
            shard["event"].to_numpy().view(np.uint64), contexts
        )
        return pa.table(
            {"shard": pa.repeat(shard["shard"][0], len(keys)), "context": keys}
        )

    def process_shard(shard: pa.Table, shard_counts: pa.Table) -> pa.Table:
        return shard_fn(shard, _BitCounts(shard_counts))

    n_shards = math.ceil((events.count() + 1) / events_per_shard)
    event_hash = xxhash64("event")
    shards = events.withColumns(
        {"order": event_hash, "shard": pmod(event_hash, lit(n_shards)).cast("int")}
    ).groupBy("shard")
    shard_counts = shards.applyInArrow(
        extract_context_keys, "shard INT, context LONG"
    ).join(counts, "context")
    return materialize(
        shards.cogroup(shard_counts.groupBy("shard")).applyInArrow(
            process_shard, schema
        )
    )


def _distinct_context_keys(events: np.ndarray, contexts: Contexts) -> np.ndarray:
    """Return the distinct context keys of `events`. Sorting first groups events that share low-order contexts."""
    events = np.sort(events)
    key_batches = [
        _sort_and_deduplicate(contexts.locate(events[chunk])[2].ravel())
        for chunk in _parts(len(events), _LOOKUP_BATCH_SIZE)
    ]
    return _sort_and_deduplicate(np.concatenate([np.empty(0, np.int64), *key_batches]))


def _compute_costs(
    events: np.ndarray, contexts: Contexts, bit_counts: _BitCounts, mixer: Mixer
) -> np.ndarray:
    costs = np.empty(len(events))
    for chunk in _parts(len(events), _PREDICTION_BATCH_SIZE):
        bits, known_bits, keys = contexts.locate(events[chunk])
        costs[chunk] = mixer.costs(
            bits, known_bits, *log_odds_and_evidence(*bit_counts.of(keys))
        )
    return costs


def _sort_and_deduplicate(values: np.ndarray) -> np.ndarray:
    """Sort `values` in place and return the distinct values."""
    values.sort()
    return values[run_starts(values)]


def _parts(length: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, length)) for start in range(0, length, size))
