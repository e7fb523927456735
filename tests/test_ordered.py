"""Compare range-partitioned ordered scans with native window functions."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, spark_partition_id

from tests.brute_force import group_by_user
from tests.support import assert_same_rows, create_df, collect_sorted
from windrow.functions.measures import max_measure, min_measure, total
from windrow.operators import ordered

SCHEMA = "key STRING, at BIGINT, id BIGINT, amount BIGINT"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = (
        ["hot"] * 12
        + [None] * 4
        + ["", "é", "😀", "\uffff", 'a"\\']
        + [f"k{i}" for i in range(15)]
    )
    return create_df(
        spark,
        [
            (
                rng.choice(keys),
                rng.choice([None, 5, rng.randrange(-99, 99)]),
                index,
                amount,
            )
            for index, amount in enumerate(
                rng.choices([None, None, *range(-5, 9)], k=3000)
            )
        ],
        SCHEMA,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_native_window_for_every_frame(rows, keys):
    actual_df = ordered.scan(
        rows,
        keys,
        ["at", "id"],
        place=ordered.row_position(),
        so_far=ordered.cumulative(total("amount")),
        record=ordered.before(max_measure("amount")),
        low=ordered.reverse_cumulative(min_measure("amount")),
        whole=ordered.overall(total("amount")),
        last=ordered.previous("amount"),
        next=ordered.following("amount"),
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = rows.select(
        "*",
        count("*").over(window),
        F.sum("amount").over(window),
        F.max("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("amount").over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.sum("amount").over(Window.partitionBy(*keys)),
        lag("amount").over(window),
        lead("amount").over(window),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize("size", [0, 1, 2])
def test_scan_with_fewer_rows_than_partitions(spark, size):
    df = create_df(spark, [("a", 0, index, 1) for index in range(size)], SCHEMA)
    numbered_df = ordered.scan(df, ["key"], ["id"], place=ordered.row_position())
    assert collect_sorted(numbered_df.select("id", "place")) == [
        (index, index + 1) for index in range(size)
    ]


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(20_000).selectExpr("'hot' AS key", "0 AS at", "id")
    numbered_df = ordered.scan(
        skewed_df, ["key"], ["at", "id"], place=ordered.row_position()
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("place") == col("id") + 1)
    )
    partition_sizes = [size for _, size in collect_sorted(partition_counts_df)]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 3


def test_scan_can_be_planned_with_high_partition_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    df = session.range(20_000, numPartitions=2).selectExpr("id % 3 AS key", "id")
    numbered_df = ordered.scan(df, ["key"], ["id"], place=ordered.row_position())
    assert numbered_df.filter("place = id DIV 3 + 1").count() == 20_000


def test_exact_quantiles(spark):
    rng = random.Random(2)
    values = (
        [("hot", rng.randrange(-50, 400)) for _ in range(2000)]
        + [("one", 7)]
        + [("few", n) for n in range(20)]
    )
    probabilities = {
        "low": Fraction(0),
        "half": Fraction("0.5"),
        "tail": Fraction("0.95"),
        "high": Fraction(1),
    }
    expected = [
        (
            key,
            len(group),
            *(
                group[max(math.ceil(probability * len(group)), 1) - 1][0]
                for probability in probabilities.values()
            ),
        )
        for key, group in group_by_user(values).items()
    ]
    df = create_df(spark, values, "key STRING, value BIGINT")
    assert_same_rows(
        ordered.exact_quantiles(df, ["key"], "value", **probabilities), expected
    )
