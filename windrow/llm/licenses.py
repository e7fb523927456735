"""License detection by n-gram diagonal voting, using only native Spark expressions.

Each document n-gram is joined to its occurrences in the templates. A match votes for a *diagonal*: the document
position minus the template position, i.e. the template's implied start offset. A verbatim copy puts all votes on
one diagonal, while inserted or deleted words shift later votes to a nearby one. Neighbouring diagonals are
therefore merged into a candidate span, which is then verified against the template.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from windrow.llm.columns import (
    ALPHANUMERIC_WORD,
    ascii_lower,
    join_lookup,
    row_key,
    text_or_empty,
    extract_words,
)
from windrow.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 3

# Templates are broadcast in batches of about this many words. Each extra batch costs another scan of the documents.
_BROADCAST_WORDS = 200_000


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Add the word count `n_words` and license `matches` to every document.

    Words are runs of letters and digits, with ASCII letters lowercased. Each match holds a zero-based `first_word`
    and exclusive `end_word`, the `template` index and `label`, and a `similarity`: one minus the edit distance to
    the template, normalised by the longer string's length. Matches are sorted by position and may overlap.

    Null and empty texts have no words or matches, and long texts are not truncated. Duplicate rows get identical
    results, existing output columns are overwritten, and empty input produces empty output.
    """
    wordings = [
        re.findall(ALPHANUMERIC_WORD, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not templates
        or not all(0 < len(words) <= _BROADCAST_WORDS for words in wordings)
        or gram_words < 1
    ):
        raise ValueError(
            f"a scan needs templates of 1 to {_BROADCAST_WORDS} words, and a k-gram needs a word"
        )
    catalog = _build_template_catalog(
        docs.sparkSession, templates, wordings, gram_words
    )
    prefix_length = min(gram_words, *map(len, wordings))

    def scan_batch(template_ids: list[int]) -> DataFrame:
        batch = catalog.filter(
            col("template").between(template_ids[0], template_ids[-1])
        )
        votes = _aggregate_diagonal_matches(
            docs, broadcast(_template_ngrams(batch, prefix_length)), prefix_length
        )
        return _verify_candidates(
            _merge_diagonals(votes).join(broadcast(batch.drop("slack")), "template")
        )

    batch_ids = [
        total_words // _BROADCAST_WORDS
        for total_words in accumulate(map(len, wordings))
    ]
    batches = groupby(range(len(templates)), batch_ids.__getitem__)
    spans = reduce(
        DataFrame.union, (scan_batch(list(template_ids)) for _, template_ids in batches)
    )
    match = struct("first_word", "end_word", "template", "label", "similarity")
    matches = spans.groupBy("key").agg(sort_array(collect_set(match)).alias("matches"))
    with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(ALPHANUMERIC_WORD)).cast("long")
    )
    return join_lookup(with_counts, row_key(), matches).withColumn(
        "matches", coalesce("matches", array())
    )


def _build_template_catalog(
    spark: SparkSession,
    templates: Sequence[Template],
    wordings: list[list[str]],
    gram_words: int,
) -> DataFrame:
    """Build a DataFrame with one row per template. `slack` is the number of words that may differ in a match."""

    def build_row(index: int, template: Template, words: list[str]) -> Column:
        width = min(gram_words, len(words))
        max_edits = int(round(len(words) * (1 - template.min_similarity), 9))
        values = {
            "template": index,
            "label": template.label,
            "wording": " ".join(words),
            "length": len(words),
            "width": width,
            "slack": max_edits,
            # Each edited word invalidates at most `width` n-grams.
            "min_votes": len(words) - width + 1 - max_edits * width,
            "min_similarity": float(template.min_similarity),
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    rows = map(build_row, range(len(templates)), templates, wordings)
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def _ngram_hash(prefix_length: int, position_col: str) -> Column:
    """Hash an n-gram's first `prefix_length` words into a join key. The prefix must fit the shortest template."""
    return xxhash64(
        *(get("words", col(position_col) + i) for i in range(prefix_length))
    ).alias("gram_hash")


def _template_ngrams(catalog: DataFrame, prefix_length: int) -> DataFrame:
    positions = explode(sequence(lit(0), col("length") - col("width"))).alias("place")
    ngram = F.slice("words", col("place") + 1, col("width")).alias("gram")
    exploded = catalog.select("*", split("wording", " ").alias("words"), positions)
    return exploded.select(
        "template",
        "length",
        "slack",
        "place",
        ngram,
        _ngram_hash(prefix_length, "place"),
    )


def _aggregate_diagonal_matches(
    docs: DataFrame, template_ngrams: DataFrame, prefix_length: int
) -> DataFrame:
    """Collect matched template positions (`places`) and context (`around`) per document, template and diagonal."""
    tokenized = docs.select(
        row_key().alias("key"),
        extract_words(ascii_lower(text_or_empty()), ALPHANUMERIC_WORD).alias("words"),
    )
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    diagonal = col("position") - col("place")
    context_start = greatest(diagonal - col("slack"), lit(0))
    context = F.slice("words", context_start + 1, col("length") + 2 * col("slack"))
    return (
        exploded.select(
            "key", "words", "position", _ngram_hash(prefix_length, "position")
        )
        .join(template_ngrams, "gram_hash")
        .filter(F.slice("words", col("position") + 1, size("gram")) == col("gram"))
        .select(
            "key",
            "template",
            "slack",
            "place",
            diagonal.alias("diagonal"),
            context.alias("around"),
        )
        .groupBy("key", "template", "slack", "diagonal")
        .agg(collect_set("place").alias("places"), first("around").alias("around"))
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge consecutive diagonals that are at most `slack` apart into a single candidate."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_chain = col("diagonal") - lag("diagonal").over(window) > col("slack")
    return (
        votes.withColumn("opens", starts_new_chain)
        .withColumn("chain", count_if("opens").over(window))
        .groupBy("key", "template", "slack", "chain")
        .agg(
            size(array_distinct(flatten(collect_list("places")))).alias("n_votes"),
            F.max(struct(size("places"), "diagonal", "around")).alias("strongest"),
            F.min(struct(array_min("places"), "diagonal"))["diagonal"].alias(
                "first_diagonal"
            ),
            F.max(struct(array_max("places"), "diagonal"))["diagonal"].alias(
                "last_diagonal"
            ),
        )
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Extract each candidate's span from the context of its top-voted diagonal, and filter by votes and similarity."""
    context = col("strongest.around")
    offset = greatest(col("strongest.diagonal") - col("slack"), lit(0))
    start = greatest("first_diagonal", offset)
    end = greatest(
        start, least(col("last_diagonal") + col("length"), offset + size(context))
    )
    span = array_join(F.slice(context, start - offset + 1, end - start), " ")
    distance = levenshtein(span, "wording") / greatest(length(span), length("wording"))
    return (
        candidates.filter("n_votes >= min_votes")
        .withColumns(
            {
                "first_word": start.cast("long"),
                "end_word": end.cast("long"),
                "similarity": 1 - distance,
            }
        )
        .filter("similarity >= min_similarity")
    )
