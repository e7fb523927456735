"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over transformed text statistics. Its mean and covariance come from one Spark aggregation
over all labelled documents. The covariance is shrunk and factored once, and tasks score with the Cholesky factor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    col,
    explode,
    posexplode_outer,
)

from windrow.llm.columns import NON_WHITESPACE_WORD, temp_column_name, text_or_empty
from windrow.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    Words,
    slice_batches,
    expand_group_indices,
    segment_sums,
)

MIN_SCORE = 0.7

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#$%&*+<=>\\^_`{|}~",
    "punctuation": b"!,.:;?",
}
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "stutter",
    "repeated_phrases",
    "repeated_lines",
    *_BYTE_CLASSES,
)
# Pseudo-counts of plain prose added to every text as smoothing, so that a few words can't make it an outlier.
_PRIOR_WORDS, _PRIOR_WORD_BYTES = 10, 50


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: its log prior, mean, and the lower Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for row, weights in enumerate(self.factor):
            whitened[row] = (
                whitened[row] - (weights[:row, None] * whitened[:row]).sum(axis=0)
            ) / weights[row]
        return (
            self.log_prior
            - np.log(self.factor.diagonal()).sum()
            - (whitened**2).sum(axis=0) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, pooling: float = 0.1, ridge: float = 0.05
) -> QualityModel:
    """Fit the classifier on all documents whose `quality` in `labels` is 0 or 1, using only text features.

    `pooling` shrinks each class covariance towards the pooled covariance, and `ridge` towards the pooled diagonal.
    Null labels and ids are ignored, and labels are deduplicated. With no bad examples every text scores 1; with
    only bad examples every text scores 0.
    """

    @arrow_udf("array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in (
            compute_text_statistics(Texts.of(texts)) for texts in slice_batches(batches)
        ):
            yield pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * n_features, features.ravel()
            )

    n_features = len(STATISTICS)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    # Prepend a constant 1 so that the sums of products also yield the row count and per-feature sums.
    examples = docs.select(
        "doc_id", array_prepend(featurize(text_or_empty()), 1.0).alias("point")
    ).join(valid_labels, "doc_id")
    product_sums = [
        F.sum(col("value") * col("point")[column]) for column in range(n_features + 1)
    ]
    grouped = examples.select(
        "*", posexplode_outer("point").alias("row", "value")
    ).groupBy("quality", "row")
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for quality, row, *sums in grouped.agg(*product_sums).collect():
        moments[quality, row] = sums
    return _fit_from_moments(moments, pooling, ridge)


def with_quality_score(
    docs: DataFrame, model: QualityModel, *, output: str = "score"
) -> DataFrame:
    """Add each document's probability of being good quality, based only on its full text.

    Null and empty texts are scored normally, with all counts at 0. Duplicate rows get identical scores, an
    existing `output` column is overwritten, and empty input produces empty output.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield pa.array(model.score(compute_text_statistics(Texts.of(texts))))

    # Wrap the UDF in a generator so that a downstream filter on the score doesn't evaluate it again.
    return docs.withColumn(output, explode(array(score(text_or_empty()))))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving the input columns."""
    score_col = temp_column_name()
    return (
        with_quality_score(docs, model, output=score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def compute_text_statistics(texts: Texts) -> np.ndarray:
    """Compute `STATISTICS` per text, taking logs of sizes and square roots of ratios to approximate normality."""
    words = texts.words(NON_WHITESPACE_WORD)
    lines = texts.words(r"[^\n]+")
    n_words = words.counts + _PRIOR_WORDS
    n_lines = lines.counts + 1
    word_bytes = (
        segment_sums(words.ends - words.starts, words.offsets) + _PRIOR_WORD_BYTES
    )
    hashes = words.hashes()
    adjacent_duplicates = (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
    sizes = [n_words, word_bytes / n_words, n_words / n_lines]
    ratios = [
        segment_sums(adjacent_duplicates, words.offsets) / n_words,
        _count_duplicate_hashes(words, words.shingles(3)) / n_words,
        _count_duplicate_hashes(lines, lines.hashes()) / n_lines,
        *(
            _count_byte_occurrences(texts, byte_class) / word_bytes
            for byte_class in _BYTE_CLASSES.values()
        ),
    ]
    return np.column_stack([*map(np.log, sizes), *map(np.sqrt, ratios)])


def _count_byte_occurrences(texts: Texts, byte_class: bytes) -> np.ndarray:
    mask = np.frombuffer(
        texts.data.translate(bytes(byte in byte_class for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))


def _count_duplicate_hashes(tokens: Words, hashes: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    text_indices = expand_group_indices(tokens.counts)[0]
    keys = hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    return np.bincount(
        text_indices[order[1:][np.diff(keys[order]) == 0]], minlength=len(tokens.counts)
    )


def _fit_from_moments(
    moments: np.ndarray, pooling: float, ridge: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    n_features = moments.shape[1] - 1
    means = moments[:, 0, 1:] / np.maximum(counts, 1)[:, None]
    scatters = (
        moments[:, 1:, 1:]
        - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    )
    pooled_cov = scatters.sum(axis=0) / max(counts.sum(), 1)
    priors = counts / counts.sum() if counts.any() else np.array([0.0, 1.0])

    def fit_gaussian(label: int) -> Gaussian:
        # Classes with few examples are shrunk more strongly towards the pooled covariance.
        class_cov = (scatters[label] + n_features * pooled_cov) / (
            counts[label] + n_features
        )
        cov = (1 - ridge) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + ridge * np.diag(pooled_cov.diagonal())
        factor = np.linalg.cholesky(cov + 1e-6 * np.eye(n_features))
        return Gaussian(
            np.log(priors[label]) if priors[label] else -np.inf, means[label], factor
        )

    return QualityModel(bad=fit_gaussian(0), good=fit_gaussian(1))
