"""Rules for advancing a stream's watermark.

A watermark based on the maximum event time across partitions makes all events from a lagging partition late,
for example after an outage. Tracking the slowest partition avoids that data loss at the cost of latency.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.instants import to_millis

WatermarkState = Mapping[str, int]


@dataclass(frozen=True)
class Watermark:
    """The time up to which windows are closed. `at_ms` is None until the watermark first advances.

    `partitions` holds each partition's maximum `event_ms`, plus its `first_arrived_ms` and `last_arrived_ms`, for
    use by `SlowestPartitionRule`.
    """

    at_ms: int | None = None
    partitions: Mapping[str, WatermarkState] = field(default_factory=dict)

    def following(self, time_ms: int | None, delay: timedelta) -> "Watermark":
        """Return the watermark advanced to `time_ms` minus `delay`. It never decreases."""
        if time_ms is None:
            return self
        candidate_ms = time_ms - to_millis(delay, allow_zero=True)
        return Watermark(
            candidate_ms if self.at_ms is None else max(self.at_ms, candidate_ms),
            self.partitions,
        )


@dataclass(frozen=True)
class MaxEventTimeRule:
    """Tracks the maximum event time across all partitions, like Spark's built-in watermark."""

    def advance(
        self,
        watermark: Watermark,
        events: DataFrame,
        delay: timedelta,
        partitions: Collection[int] = (),
    ) -> Watermark:
        """Return the watermark after a micro-batch of events from `filter_usable_events`."""
        return watermark.following(events.agg(F.max("event_ms")).first()[0], delay)


@dataclass(frozen=True)
class SlowestPartitionRule:
    """Tracks the lowest per-partition maximum event time, and doesn't advance until every partition has data.

    An idle partition therefore keeps all windows open. With `idle_after`, a partition is excluded once its last
    arrival (or the topic's first, if it has none) lags the topic's latest by more than that timeout. It is
    included again when it resumes.
    """

    idle_after: timedelta | None = None

    def advance(
        self,
        watermark: Watermark,
        events: DataFrame,
        delay: timedelta,
        partitions: Collection[int] = (),
    ) -> Watermark:
        """Return the watermark after a micro-batch of events from `filter_usable_events`.

        `partitions` lists the topic's partition IDs. Collects one row per partition to the driver.
        """
        states = dict(watermark.partitions)
        time_bounds = events.groupBy("partition_id").agg(
            F.max("event_ms"), F.min("arrived_ms"), F.max("arrived_ms")
        )
        for partition_id, event_ms, first_ms, last_ms in time_bounds.collect():
            previous_state = states.get(str(partition_id), {})
            states[str(partition_id)] = {
                "event_ms": max(event_ms, previous_state.get("event_ms", event_ms)),
                "first_arrived_ms": min(
                    first_ms, previous_state.get("first_arrived_ms", first_ms)
                ),
                "last_arrived_ms": max(
                    last_ms, previous_state.get("last_arrived_ms", last_ms)
                ),
            }
        all_partitions_seen = states.keys() >= set(map(str, partitions))
        slowest_event_ms = (
            self._slowest(list(states.values()), all_partitions_seen)
            if states
            else None
        )
        return Watermark(watermark.at_ms, states).following(slowest_event_ms, delay)

    def _slowest(
        self, states: list[WatermarkState], all_partitions_seen: bool
    ) -> int | None:
        max_arrived_ms = max(state["last_arrived_ms"] for state in states)

        def is_active(idle_since_ms: int) -> bool:
            return (
                self.idle_after is None
                or max_arrived_ms - idle_since_ms <= to_millis(self.idle_after)
            )

        if not all_partitions_seen and is_active(
            min(state["first_arrived_ms"] for state in states)
        ):
            return None
        return min(
            state["event_ms"] for state in states if is_active(state["last_arrived_ms"])
        )


WatermarkRule = MaxEventTimeRule | SlowestPartitionRule
