"""Record schemas and default topic names. The library never relies on schema inference."""

EVENT_TOPIC = "input_events"
TEXT_TOPIC = "input-topic"
METRIC_TOPIC = "output-topic"

# Output topic for each window type.
RESULT_TOPICS = {
    "Tumbling": "tumbling_window_out",
    "Sliding": "sliding_window_out",
    "Session": "session_window_out",
}

DEFAULT_PARTITIONS = 2
TOTAL_MESSAGES = "TotalMessages"

# Placeholder for a missing user or action in a message.
UNKNOWN = "unknown"

# Key for counts aggregated across all users.
ALL_USERS = "all"

POSITION = "topic STRING, partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP"
RECORD = f"{POSITION}, msg_key STRING, payload BINARY"
REJECT = f"{RECORD}, reason STRING"

START_OFFSET = "topic STRING, partition_id BIGINT, next_offset BIGINT"
OFFSET_COMMIT = f"group_name STRING, {START_OFFSET}, committed_at TIMESTAMP"

EVENT = "user_id STRING, event_time TIMESTAMP, event_value DOUBLE"
ARCHIVED_EVENT = f"record_id BIGINT, {EVENT}, arrived_at TIMESTAMP, partition_id BIGINT"
UPLOADED_EVENT = f"{EVENT}, uploaded_at TIMESTAMP"

BOUNDS = "window_start TIMESTAMP, window_end TIMESTAMP"
WINDOW_RESULT = f"window_type STRING, result_key STRING, {BOUNDS}, total DOUBLE"

SITE_EVENT = "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
