"""Look up the corpus-wide frequencies of each text's words, shingles or other keys.

One row per key and document would be many times larger than the corpus, and hot keys would cause skew. Instead,
distinct texts are hash-partitioned into blocks of a few megabytes. Each block sends each of its keys once, in
one request packet per key range, and receives the corpus-wide totals in response.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from windrow.llm.columns import text_digest, text_or_empty
from windrow.llm.texts import (
    Texts,
    counts_to_offsets,
    run_starts,
    sum_by_key,
    segment_sums,
)
from windrow.runtime import get_parallelism

BLOCK_BYTES = 6 << 20

# Returns a block's 64-bit hashes and their weights (None if each hash counts once).
KeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]
# Maps hashes from a block to their values.
ValueLookup = Callable[[np.ndarray], np.ndarray]

_ROW_BYTES = 64
_PACKET_SCHEMA = "block LONG, bucket LONG, keys BINARY, counts BINARY"


@dataclass(frozen=True)
class _KeySpace:
    """A hash space split into 2^bucket_bits ranges. Unless `exact`, only a hash's next 32 bits are kept and sent."""

    bucket_bits: int
    exact: bool

    @property
    def sent_as(self) -> type:
        return np.uint64 if self.exact else np.uint32

    @property
    def bucket_shift(self) -> int:
        return 64 - self.bucket_bits if self.exact else 32

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.bucket_bits - self.bucket_shift)

    def pack(
        self, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        columns = {"keys": keys.astype(self.sent_as), "counts": counts}
        return {
            name: Texts(values.tobytes(), offsets * values.itemsize)
            .to_arrow()
            .cast(pa.binary())
            for name, values in columns.items()
        }

    def unpack(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = Texts.of(packets["counts"])
        offsets = counts.offsets // 8
        prefixes = packets["bucket"].to_numpy().astype(np.uint64) << self.bucket_shift
        keys = np.repeat(prefixes, np.diff(offsets)) | np.frombuffer(
            Texts.of(packets["keys"]).data, self.sent_as
        )
        return keys, np.frombuffer(counts.data, np.int64), offsets


class CorpusCounts:
    """Corpus-wide totals for one block's keys. Summing `n_distinct` over all blocks gives the distinct key count."""

    def __init__(self, space: _KeySpace, responses: pa.Table):
        keys, totals, _ = space.unpack(responses.sort_by("bucket"))
        self._space = space
        self._keys = np.append(keys, ~np.uint64(0))
        self._totals = np.append(totals, 0)
        self.n_distinct = int(responses["n_distinct"].to_numpy().sum())

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each key's total, or 0 if it is below the requested `min_count`."""
        keys = self._space.shorten(hashes)
        indices = np.searchsorted(self._keys, keys)
        return self._totals[indices] * (self._keys[indices] == keys)


class TextBlocks:
    """The distinct texts of a corpus, hash-partitioned evenly into blocks.

    A block is a table of `digest`, `text`, `doc_id` (the minimum across duplicates) and `weight` (summed across
    duplicates), ordered by id and digest. Duplicates are also merged before the shuffle, so they don't cause skew.
    """

    def __init__(self, docs: DataFrame, weight: Column | None = None):
        weight = lit(1) if weight is None else weight
        self.n_bytes = (
            docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
        )
        self._count = max(
            math.ceil(self.n_bytes / BLOCK_BYTES), get_parallelism(docs.sparkSession)
        )
        rows = docs.select(
            text_digest().alias("digest"),
            text_or_empty().alias("text"),
            col("doc_id").cast("long"),
            weight.cast("long").alias("weight"),
        )
        self._rows = (
            rows.mapInArrow(
                _merge_duplicates,
                "digest BINARY, text STRING, doc_id LONG, weight LONG",
            )
            .withColumn("block", pmod(xxhash64("digest"), lit(self._count)))
            .repartition("block")
            .groupBy("block", "digest")
            .agg(
                first("text").alias("text"),
                F.min("doc_id").alias("doc_id"),
                F.sum("weight").alias("weight"),
            )
        )

    def map_with_counts(
        self,
        extract_keys: KeyExtractor,
        func: Callable[[pa.Table, CorpusCounts], pa.Table],
        schema: str,
        *,
        min_count: int,
        exact: bool,
    ) -> DataFrame:
        """Count keys across all blocks, then call `func` with each block and the totals of its keys.

        Unless `exact`, half as many bytes are shuffled, and hash collisions inflate about one total in a thousand.
        Totals are never undercounted.
        """
        space = _KeySpace(self._count.bit_length(), exact)

        def aggregate_bucket(packets: pa.Table) -> pa.Table:
            packets = packets.sort_by("block")
            keys, counts, offsets = space.unpack(packets)
            order = np.argsort(keys)
            run_offsets = np.append(run_starts(keys[order]), len(keys))
            sums = segment_sums(counts[order], run_offsets)
            totals = np.empty_like(counts)
            totals[order] = np.repeat(sums, np.diff(run_offsets))
            is_frequent = totals >= min_count
            n_distinct = np.zeros(len(packets), np.int64)
            n_distinct[0] = np.count_nonzero(sums >= min_count)
            header = {name: packets[name] for name in ("block", "bucket")}
            payload = space.pack(
                keys[is_frequent],
                totals[is_frequent],
                counts_to_offsets(is_frequent)[offsets],
            )
            return pa.table(header | payload | {"n_distinct": n_distinct})

        def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(_sort_block(block), CorpusCounts(space, responses))

        blocks = self._rows.groupBy("block")
        requests = self._questions(extract_keys, space)
        responses = requests.groupBy("bucket").applyInArrow(
            aggregate_bucket, f"{_PACKET_SCHEMA}, n_distinct LONG"
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            map_block, schema
        )

    def map_with_values(
        self,
        extract_keys: KeyExtractor,
        values: DataFrame,
        func: Callable[[pa.Table, ValueLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up every block's keys in `values`, then call `func` with each block and a lookup for its keys.

        `values` has a unique 64-bit hash `key` and a double `value`. A missing key raises an error.
        """
        space = _KeySpace(self._count.bit_length(), exact=True)

        def look_up(packets: pa.Table, entries: pa.Table) -> pa.Table:
            keys, _, offsets = space.unpack(packets)
            entry_keys = entries["key"].to_numpy().view(np.uint64)
            order = np.argsort(entry_keys)
            results = _lookup_values(
                entry_keys[order], entries["value"].to_numpy()[order], keys
            )
            return pa.table(
                {name: packets[name] for name in ("block", "bucket")}
                | space.pack(keys, results, offsets)
            )

        def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            keys, results, _ = space.unpack(responses.sort_by("bucket"))
            return func(
                _sort_block(block),
                partial(_lookup_values, keys, results.view(np.float64)),
            )

        entries = values.select(
            shiftrightunsigned("key", space.bucket_shift).alias("bucket"),
            "key",
            "value",
        )
        requests = self._questions(extract_keys, space)
        responses = (
            requests.groupBy("bucket")
            .cogroup(entries.groupBy("bucket"))
            .applyInArrow(look_up, _PACKET_SCHEMA)
        )
        return (
            self._rows.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(map_block, schema)
        )

    def _questions(self, extract_keys: KeyExtractor, space: _KeySpace) -> DataFrame:
        def build_requests(block: pa.Table) -> pa.Table:
            hashes, weights = extract_keys(_sort_block(block))
            keys, counts = sum_by_key(space.shorten(hashes), weights)
            buckets = (keys >> space.bucket_shift).astype(np.int64)
            starts = run_starts(buckets)
            header = {
                "block": np.full(len(starts), block["block"][0].as_py()),
                "bucket": buckets[starts],
            }
            return pa.table(
                header | space.pack(keys, counts, np.append(starts, len(keys)))
            )

        return self._rows.groupBy("block").applyInArrow(build_requests, _PACKET_SCHEMA)


def _lookup_values(
    known: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(known, keys)
    if (indices == len(known)).any() or (known[indices] != keys).any():
        raise KeyError(
            "a block has a key without a value; its texts may have changed between two reads"
        )
    return values[indices]


def _merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        merged = indexed.group_by("digest", use_threads=False).aggregate(
            [("row", "min"), ("doc_id", "min"), ("weight", "sum")]
        )
        for chunk in merged.to_batches(max_chunksize=512):
            columns = [
                chunk["digest"],
                batch["text"].take(chunk["row_min"]),
                chunk["doc_id_min"],
                chunk["weight_sum"],
            ]
            yield pa.record_batch(columns, names=batch.schema.names)


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
