"""A smoothed unigram model over the full corpus vocabulary, used as a baseline for stronger language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from windrow.llm.blocks import CorpusCounts, TextBlocks
from windrow.llm.columns import NON_WHITESPACE_WORD, join_skewed_lookup, text_digest
from windrow.llm.texts import Texts, Words, expand_group_indices, segment_sums
from windrow.runtime import materialize

SMOOTHING = 0.1

_SUMS_SCHEMA = "digest BINARY, weight LONG, n_words LONG, n_known LONG, log_counts DOUBLE, vocabulary_share LONG"


def with_unigram_score(
    docs: DataFrame, is_training: Column, *, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `train_tokens` and `unigram_score` to every document.

    Tokens are whitespace-delimited words, ASCII-lowercased and identified by 64-bit hashes, plus one end-of-text
    token. Counts come from the rows where `is_training` is true. The score is the sum of the tokens' log10
    probabilities, with `smoothing` added to each count and to a single unknown token. The vocabulary is never
    collected on one node, so it can be arbitrarily large.

    Null and empty texts contain only the end-of-text token. Duplicate rows are each counted and get identical
    results. Without training rows, all scores are 0. Existing output columns are overwritten, and empty input
    produces empty output.
    """

    def get_weighted_hashes(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = _tokenize(block)
        return words.hashes(), np.repeat(block["weight"].to_numpy(), words.counts)

    def sum_counts(block: pa.Table, corpus_counts: CorpusCounts) -> pa.Table:
        words = _tokenize(block)
        counts = corpus_counts.of(words.hashes())
        log_counts = np.bincount(
            expand_group_indices(words.counts)[0],
            np.log10(counts + smoothing),
            len(block),
        )
        return pa.table(
            {
                "digest": block["digest"],
                "weight": block["weight"],
                "n_words": words.counts,
                "n_known": segment_sums(counts > 0, words.offsets),
                "log_counts": log_counts.astype(float),
                "vocabulary_share": np.pad(
                    [corpus_counts.n_distinct], (0, len(block) - 1)
                ),
            }
        )

    blocks = TextBlocks(docs, weight=when(is_training, 1).otherwise(0))
    sums = materialize(
        blocks.map_with_counts(
            get_weighted_hashes, sum_counts, _SUMS_SCHEMA, min_count=1, exact=True
        )
    )
    totals = sums.selectExpr(
        "sum(weight)", "sum(weight * (n_words + 1))", "sum(vocabulary_share)"
    ).first()
    n_train_docs, n_train_tokens, n_distinct_words = (total or 0 for total in totals)
    has_end_token = int(n_train_docs > 0)
    normalizer = np.log10(
        n_train_tokens + smoothing * (n_distinct_words + has_end_token + 1)
    )
    n_tokens = col("n_words") + 1
    scores = sums.select(
        col("digest").alias("key"),
        n_tokens.alias("n_tokens"),
        (col("n_known") + has_end_token).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            + np.log10(n_train_docs + smoothing)
            - n_tokens * normalizer
        ).alias("unigram_score"),
    )
    return join_skewed_lookup(docs, text_digest(), scores, spread_by="doc_id")


def _tokenize(block: pa.Table) -> Words:
    return Texts.of(block["text"]).lower().words(NON_WHITESPACE_WORD)
