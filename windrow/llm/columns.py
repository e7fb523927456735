"""Shared column expressions and join helpers for the document operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    translate,
    unhex,
)

from windrow.operators.skew import salted_join

# Matches runs of any characters except ASCII whitespace.
NON_WHITESPACE_WORD = r"[^\x20\x09-\x0D]+"
# Matches runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str) -> Column:
    """Tokenize text into an array of all matches of `pattern`."""
    return regexp_extract_all(text, lit(pattern), 0)


def text_digest() -> Column:
    """Return a content hash of `text`: the first 128 bits of its SHA-256 digest."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def row_key(doc_id: Column | None = None, digest: Column | None = None) -> Column:
    """Build a composite key that distinguishes documents even when IDs are duplicated or null.

    Unlike the digest alone, this key distributes duplicate texts across partitions.
    """
    doc_id = col("doc_id") if doc_id is None else doc_id
    digest = text_digest() if digest is None else digest
    return F.struct(doc_id.cast("long").alias("doc_id"), digest.alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` references it repeatedly or inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def join_lookup(
    docs: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `lookup_df` on its unique `key` column. Its other columns overwrite same-named columns in `docs`."""
    value_columns = [column for column in lookup_df.columns if column != "key"]
    join_key = temp_column_name()
    keyed_df = docs.withColumn(join_key, key).drop(*value_columns)
    return keyed_df.join(
        lookup_df.withColumnRenamed("key", join_key), join_key, how
    ).drop(join_key)


def join_skewed_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, *, spread_by: str
) -> DataFrame:
    """Like `join_lookup`, but salt the join to handle a skewed `key`, such as a text digest."""
    value_columns = [column for column in lookup_df.columns if column != "key"]
    join_key = temp_column_name()
    keyed_df = df.withColumn(join_key, key).drop(*value_columns)
    return salted_join(
        keyed_df,
        lookup_df.withColumnRenamed("key", join_key),
        join_key,
        "left",
        spread_by=spread_by,
    ).drop(join_key)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as columns. The struct is evaluated once, even if filters reference them."""
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, explode(array(struct)))
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in field_names}
    ).drop(temp_column)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
