"""Quality filtering with two fixed rules and a learned decision list, evaluated as native Spark expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from windrow.llm.columns import (
    NON_WHITESPACE_WORD,
    let,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from windrow.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}
_REPEAT_WINDOW = 3
COUNTS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns, computed over each full text. Words are split on ASCII whitespace.

    word_chars       code points in words
    n_repeat_words   words covered by trigrams that occur more than once in the text
    n_lines          non-blank lines, of which `n_dup_lines` duplicate an earlier line
    """

    def build_counts(words: Column, lines: Column) -> Column:
        values = [
            size(words),
            length(array_join(words, "")),
            _count_repeated_words(words),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            *(
                regexp_count(text_or_empty(), lit(pattern))
                for pattern in _CHARACTER_CLASSES.values()
            ),
        ]
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNTS, values, strict=True)
            )
        )

    nonblank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(NON_WHITESPACE_WORD)
    )
    counts = let(
        extract_words(text_or_empty(), NON_WHITESPACE_WORD),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )
    return with_struct_fields(docs, counts, *COUNTS)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rejection rules from `labels`, where a `quality` of 0 means reject and 1 means keep.

    At most `max_examples` labelled documents are sampled by hash, and only a few numbers per document are collected.
    Null labels and ids are ignored, and labels are deduplicated. With no labels, no rules are returned.
    """
    valid_labels = labels.filter(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_examples)
    )
    with_counts = with_text_counts(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    statistics = _statistic_columns()
    examples = with_counts.select(
        F.hash("doc_id").alias("order"),
        "quality",
        *(value.alias(name) for name, value in statistics.items()),
    )
    rows = examples.orderBy(*examples.columns).limit(max_examples).collect()
    _, quality, *values = np.array(rows, float).reshape(-1, len(examples.columns)).T
    return learn_rules(dict(zip(statistics, values)), quality == 0)


def with_quality_verdict(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the `COUNTS` columns, `base_failed`, `rejected_by` and `kept` to every document.

    `base_failed` is true if a document has fewer than `min_words` words, or more than `max_repeat_percent` percent
    of its words are in repeated trigrams. Values exactly at a threshold pass. `rejected_by` describes the first
    matching rule in `rules`. `kept` is true if neither applies.

    Null and empty texts have all counts at 0, so they fail. Long texts are not truncated. Duplicate rows get
    identical results, existing output columns are overwritten, and empty input produces empty output.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return (
        with_text_counts(docs)
        .withColumns(
            {
                "base_failed": base_failed,
                "rejected_by": first_matching_rule(rules, _statistic_columns()),
            }
        )
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )


def _statistic_columns() -> dict[str, Column]:
    """Return the feature expressions available to rules, keyed by name."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": col("n_words").cast("double"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""
    n_ngrams = greatest(size(words) - _REPEAT_WINDOW + 1, lit(0))
    ngrams = transform(
        F.slice(words, 1, n_ngrams),
        lambda word, position: struct(
            concat_ws(
                " ",
                word,
                *(words[position + offset] for offset in range(1, _REPEAT_WINDOW)),
            ).alias("words"),
            position.alias("at"),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        spans = transform(
            F.filter(sorted_ngrams, is_duplicate)["at"],
            lambda i: sequence(i, i + _REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(spans)))

    return let(sort_array(ngrams), count_covered_words)
