"""Joins that handle skewed keys."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from windrow.functions.numbers import constant_array
from windrow.runtime import fits_broadcast, get_parallelism

_MIN_HOT_ROWS = 1000
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `rows` to distribute them across tasks.

    The keys of `rows` are counted first. The N most frequent are treated as hot, where N is the shuffle
    parallelism, so no other key exceeds one task's share. A fixed number of salts is allocated to the hot keys
    in proportion to their counts. Their rows are salted by the `spread_by` column, or by all scalar columns by
    default, and matching rows in `table` are replicated once per salt. The result equals that of an unsalted join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    join_keys = [on] if isinstance(on, str) else list(on)
    # Cast both sides to the same key types, because equal values of different types have different hashes.
    key_schema = rows.select(*join_keys).schema.toNullable()
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in key_schema)
    )
    salt_counts = _hot_key_salt_counts(rows, key_hash)
    if not salt_counts:
        return rows.join(table, join_keys, how)
    salt_count_map = map_from_arrays(
        constant_array([*salt_counts], "BIGINT"),
        constant_array([*salt_counts.values()], "INT"),
    )
    n_salts = when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
    salt_col = f"_{uuid.uuid4().hex}"
    salted_rows = rows.withColumn(
        salt_col,
        pmod(F.hash(*[spread_by] if spread_by else _scalar_columns(rows)), n_salts),
    )
    replicated_table = table.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_table, [*join_keys, salt_col], how).drop(
        salt_col
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Measure the lookup `table` and use a broadcast join if it is small enough, or a salted join otherwise."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)
    return salted_join(rows, table.hint("merge"), on, how, spread_by=spread_by)


def _hot_key_salt_counts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    parallelism = get_parallelism(rows.sparkSession)
    frequent_keys = (
        rows.groupBy(key_hash.alias("key"))
        .count()
        .filter(col("count") >= max(parallelism, _MIN_HOT_ROWS))
    )
    hot_key_counts = dict(frequent_keys.orderBy(desc("count"), "key").take(parallelism))
    rows_per_salt = sum(hot_key_counts.values()) / (_SALTS_PER_TASK * parallelism)
    return {
        key: math.ceil(count / rows_per_salt) for key, count in hot_key_counts.items()
    }


def _scalar_columns(rows: DataFrame) -> list[str]:
    """Return the quoted names of the scalar columns, which are always hashable."""
    return [
        f"`{field.name.replace('`', '``')}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
