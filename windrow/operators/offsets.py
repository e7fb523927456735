"""Topic offset operations: starting offsets, consumer lag and offset gap detection."""

import math
import operator
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    unix_micros,
)

from windrow.functions.instants import floor_to
from windrow.functions.measures import max_measure
from windrow.operators.ordered import previous, scan, cumulative
from windrow.runtime import broadcast_if_small, materialize

PARTITION_KEYS = ["topic", "partition_id"]

# Maximum number of partition ranges per topic in the pushdown filter.
_MAX_PUSHDOWN_RANGES = 64


def end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's end offset (maximum offset plus one) as `next_offset`."""
    return records.groupBy(*PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def filter_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's `next_offset`. Partitions without one are kept in full.

    The offsets (one per partition) are also collected to build a pushdown filter, so the table scan can
    skip records that were already consumed.
    """
    joined = records.filter(_build_pushdown_filter(offsets)).join(
        broadcast_if_small(offsets), PARTITION_KEYS, "left"
    )
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset").select(
        *records.columns
    )


def committed_offsets(
    commits: DataFrame, consumer_group: str, *topics: str
) -> DataFrame:
    """Return a consumer group's committed offsets for `topics`, or for all topics if none are given.

    The latest commit per partition is used, even if an earlier commit had a higher offset.
    """
    group_commits = commits.filter(
        (col("group_name") == consumer_group) & col("next_offset").isNotNull()
    )
    group_commits = (
        group_commits.filter(col("topic").isin(*topics)) if topics else group_commits
    )
    latest_offset = max_by("next_offset", struct("committed_at", "next_offset"))
    return group_commits.groupBy(*PARTITION_KEYS).agg(
        latest_offset.alias("next_offset")
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the offset gaps in each partition, with the arrival time of the first record after each gap.

    Offsets are packed into 64-bit bitmaps before the shuffle, and only bitmaps next to a gap are unpacked.
    """
    bitmaps = materialize(
        records.groupBy(*PARTITION_KEYS, floor_to("msg_offset", 64).alias("base")).agg(
            expr("bit_or(shiftleft(1L, INT(pmod(msg_offset, 64)))) AS bits"),
            F.max("msg_offset").alias("last"),
        )
    )
    gaps = (
        scan(bitmaps, PARTITION_KEYS, ["base"], earlier=previous("last"))
        .filter("bit_count(bits) < 64 OR earlier < base - 1")
        .withColumn(
            "present",
            expr(
                "filter(sequence(base, last), at -> getbit(bits, INT(at - base)) = 1)"
            ),
        )
        .selectExpr(
            *PARTITION_KEYS,
            "inline(arrays_zip(array_prepend(present, earlier), present)) AS (seen, msg_offset)",
        )
        .filter("seen < msg_offset - 1")
    )
    return (
        records.join(
            broadcast_if_small(materialize(gaps)), [*PARTITION_KEYS, "msg_offset"]
        )
        .groupBy(
            *PARTITION_KEYS,
            expr("seen + 1 AS first_missing"),
            expr("msg_offset - 1 AS last_missing"),
            expr("msg_offset - seen - 1 AS missing_count"),
        )
        .agg(F.min("arrived_at").alias("resumed_at"))
    )


def reader_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """For each commit, return the partition's end offset at that time, the consumer lag and a rewind flag.

    Commits and arrivals are unioned into one timeline per partition to avoid a one-to-many join.
    """
    deduped_commits = materialize(
        commits.filter("next_offset IS NOT NULL")
        .groupBy(
            "group_name", *PARTITION_KEYS, unix_micros("committed_at").alias("at_us")
        )
        .agg(F.max("next_offset").alias("next_offset"))
    )
    commit_history = materialize(
        scan(
            deduped_commits,
            ["group_name", *PARTITION_KEYS],
            ["at_us"],
            earlier_offset=previous("next_offset"),
        )
    )
    arrivals = records.select(
        *PARTITION_KEYS, unix_micros("arrived_at").alias("at_us"), "msg_offset"
    )
    # Arrivals have a null group and nulls sort first, so a commit includes arrivals with the same timestamp.
    timeline = scan(
        commit_history.unionByName(arrivals, allowMissingColumns=True),
        PARTITION_KEYS,
        ["at_us", "group_name", "msg_offset"],
        end_offset=cumulative(max_measure(col("msg_offset") + 1)),
    )
    return timeline.filter("group_name IS NOT NULL").selectExpr(
        "group_name",
        *PARTITION_KEYS,
        "timestamp_micros(at_us) AS committed_at",
        "next_offset",
        "end_offset",
        "IF(end_offset < next_offset, 0, end_offset - next_offset) AS offset_lag",
        "coalesce(next_offset < earlier_offset, false) AS rewound",
    )


def find_blocked_partitions(records: DataFrame, rejects: DataFrame) -> DataFrame:
    """For each partition, return the first rejected offset and the backlog it causes for a fail-fast consumer."""
    reject_stats = rejects.groupBy("partition_id").agg(
        F.min("msg_offset").alias("first_bad_offset"), count("*").alias("bad_records")
    )
    is_blocked = coalesce(col("msg_offset") >= col("first_bad_offset"), lit(False))
    return (
        records.join(
            broadcast_if_small(materialize(reject_stats)), "partition_id", "left"
        )
        .groupBy("partition_id", "first_bad_offset")
        .agg(
            count_if(~is_blocked).alias("clean_records"),
            count_if(is_blocked).alias("blocked_records"),
            coalesce(F.max("bad_records"), lit(0)).alias("bad_records"),
        )
    )


def _build_pushdown_filter(offsets: DataFrame) -> Column:
    """Build a predicate of simple comparisons from each partition range's minimum offset. All unread records pass."""
    offsets_by_topic = defaultdict(list)
    for topic, *partition_offset in sorted(
        offsets.select(*PARTITION_KEYS, "next_offset").dropna().collect()
    ):
        offsets_by_topic[topic].append(partition_offset)

    def build_range_filter(partition_offsets: list[list[int]]) -> Column:
        step = math.ceil(len(partition_offsets) / _MAX_PUSHDOWN_RANGES)
        predicates = [
            f"partition_id < {partition_offsets[0][0]} OR partition_id > {partition_offsets[-1][0]}"
        ]
        for i in range(0, len(partition_offsets), step):
            partitions, start_offsets = zip(*partition_offsets[i : i + step])
            last_partition = (
                partition_offsets[i + step][0] - 1
                if i + step < len(partition_offsets)
                else partitions[-1]
            )
            all_have_offsets = last_partition - partitions[0] + 1 == len(partitions)
            offset_clause = (
                f" AND msg_offset >= {min(start_offsets)}" if all_have_offsets else ""
            )
            predicates.append(
                f"partition_id >= {partitions[0]} AND partition_id <= {last_partition}{offset_clause}"
            )
        return expr(" OR ".join(predicates))

    topic_filters = (
        (col("topic") == topic) & build_range_filter(partition_offsets)
        for topic, partition_offsets in offsets_by_topic.items()
    )
    return reduce(operator.or_, topic_filters, ~col("topic").isin(*offsets_by_topic))
