"""Publish tables to topics. Each call blocks until every record has been written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from windrow import schemas
from windrow.operators.encode import event_json, to_messages
from windrow.operators.events import IS_USABLE
from windrow.operators.ordered import row_position, scan
from windrow.runtime import materialize
from windrow.sources.tables import AppendTable
from windrow.sources.transport import Transport


def publish_events(
    events: DataFrame,
    transport: Transport,
    topic: str = schemas.EVENT_TOPIC,
    partitions: int = schemas.DEFAULT_PARTITIONS,
    *,
    unpublishable_path: str,
) -> None:
    """Publish `schemas.EVENT` rows as JSON keyed by user. Rows missing a user or time go to `unpublishable_path`."""
    spark = events.sparkSession
    transport.create_topic(spark, topic, partitions)
    AppendTable(spark, unpublishable_path, schemas.EVENT).append(
        events.filter(f"NOT ({IS_USABLE})")
    )
    transport.publish(
        to_messages(events.filter(IS_USABLE), event_json(), col("user_id")), topic
    )


def publish_texts(
    df: DataFrame,
    transport: Transport,
    topic: str = schemas.TEXT_TOPIC,
    partitions: int = schemas.DEFAULT_PARTITIONS,
    *,
    text: str,
    order: Sequence[str],
) -> None:
    """Publish the `text` column, keyed by zero-based row number in ascending `order`."""
    # A materialized tie-breaker lets even a large group of duplicate rows be numbered in parallel.
    with_id_df = materialize(
        df.select(*{text, *order}, monotonically_increasing_id().alias("_copy"))
    )
    numbered_df = scan(with_id_df, [], [*order, "_copy"], _place=row_position())
    transport.create_topic(df.sparkSession, topic, partitions)
    transport.publish(to_messages(numbered_df, col(text), col("_place") - 1), topic)
