import pytest
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from tests.support import assert_same_rows, create_df, collect_sorted
from windrow.operators import skew
from windrow.operators.series import running_totals
from windrow.operators.sessions import attach_sessions, sessionize
from windrow.operators.skew import lookup_join, salted_join


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame where half the rows have key 0, a sixth have a null key, and the rest have unique keys."""
    rows = [(i, 0 if i % 2 else i + 1 if i % 3 else None) for i in range(num_rows)]
    return create_df(spark, rows, "id BIGINT, key BIGINT")


def names(spark):
    """Create a lookup table whose join key (INT) is narrower than the BIGINT key in `create_skewed_df`."""
    return create_df(
        spark,
        [(0, "hot"), (0, "hot again"), (3, "rare"), (None, "no key")],
        "key INT, name STRING",
    )


def create_burst_df(spark, user_id: str | None):
    """Create 9,000 events for one user, all in the same millisecond."""
    events_df = spark.range(9000).selectExpr(
        "id AS record_id", "7L AS event_ms", "1D AS event_value", "map() AS tags"
    )
    return events_df.withColumn("user_id", lit(user_id).cast("string"))


def max_partition_share(df) -> float:
    partition_sizes = [
        count
        for _, count in df.select(spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def shuffling(spark):
    """Return a Spark session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("join", [salted_join, lookup_join])
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("count", [0, 12, 9000])
def test_skew_joins_match_plain_join(spark, join, how, count):
    skewed_df = create_skewed_df(spark, count)
    lookup_df = names(spark)
    actual_df = join(skewed_df, lookup_df, "key", how, spread_by="id")
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, collect_sorted(expected_df))


def test_salted_join_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(create_skewed_df(spark, 12), names(spark), "key", "full")


def test_salted_join_distributes_hot_key_across_partitions(shuffling):
    assert (
        max_partition_share(
            salted_join(
                create_skewed_df(shuffling, 9000),
                names(shuffling),
                "key",
                spread_by="id",
            )
        )
        < 0.5
    )


def test_lookup_join_distributes_null_keys_when_table_is_too_large_to_broadcast(
    shuffling, monkeypatch
):
    monkeypatch.setattr(skew, "fits_broadcast", lambda df: False)
    skewed_df = shuffling.range(9000).withColumn("key", when(col("id") == 3, col("id")))
    joined_df = lookup_join(skewed_df, names(shuffling), "key", "left", spread_by="id")
    assert max_partition_share(joined_df) < 0.25
    assert_same_rows(joined_df.groupBy("name").count(), [("rare", 1), (None, 8999)])


@pytest.mark.parametrize("user", ["kiosk", None])
def test_attach_sessions_distributes_burst_across_partitions(shuffling, user):
    events_df = create_burst_df(shuffling, user)
    sessionized_df = attach_sessions(
        events_df,
        sessionize(events_df, ["user_id"], "event_ms", 30, {}),
        ["user_id"],
        "event_ms",
        30,
    )
    assert sessionized_df.columns == [*events_df.columns, "span_start", "span_end"]
    assert max_partition_share(sessionized_df) < 1 / 3
    assert_same_rows(
        sessionized_df.groupBy("user_id", "span_start", "span_end").count(),
        [(user, 7, 37, 9000)],
    )


def test_running_totals_distributes_burst_across_partitions(shuffling):
    totals_df = running_totals(create_burst_df(shuffling, "kiosk"))
    assert max_partition_share(totals_df) < 1 / 3
    assert_same_rows(
        totals_df.groupBy("trailing_total").agg(count_distinct("running_count")),
        [(9000.0, 9000)],
    )
