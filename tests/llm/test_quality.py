import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    generate_labelled_texts,
    labels,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from windrow.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from windrow.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    compute_text_statistics,
    with_quality_score,
)
from windrow.llm.quality_rules import learn_quality_rules, with_quality_verdict
from windrow.llm.texts import Texts

EXAMPLES = generate_labelled_texts(1, 600)
N_TRAINING = 400


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_documents_df(spark, [*(row[:2] for row in EXAMPLES), *edge_case_rows()])
    )


@pytest.fixture(scope="module")
def training_labels(spark):
    rows = [(doc_id, quality) for doc_id, _, quality in EXAMPLES[:N_TRAINING]]
    return with_conflicting_columns(
        labels(spark, [*rows, *rows[:9], (None, 0), (500, None), (77_777, 1)])
    )


def held_out_accuracy(predictions: dict[int, bool]) -> float:
    return np.mean(
        [predictions[doc_id] == quality for doc_id, _, quality in EXAMPLES[N_TRAINING:]]
    )


def counts(text: str | None) -> tuple:
    words = brute_force.whitespace_words(text)
    trigrams = brute_force.windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [
        line for line in (text or "").split("\n") if brute_force.whitespace_words(line)
    ]
    symbols, base_failed = re.findall("[#*$%&|<>]", text or ""), len(
        words
    ) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abA<é   \n\n\r", k=rng.randint(0, 250)))
        for _ in range(200)
    ]
    numbers = [str(number) for number in range(46)]
    texts += [
        " ".join(numbers[:45] + numbers[:15]),
        " ".join(numbers[:44] + numbers[:16]),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual_df = with_quality_verdict(
        with_conflicting_columns(create_documents_df(spark, rows)), rules=[]
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        actual_df.select(columns), [(doc_id, *counts(text)) for doc_id, text in rows]
    )
    assert actual_df.filter("kept = base_failed").isEmpty()


def test_learned_rules_generalize_to_held_out_documents(docs, training_labels):
    rules = learn_quality_rules(docs, training_labels)
    assert 2 <= len(rules) <= 6
    assert (
        held_out_accuracy(
            {
                row.doc_id: row.kept
                for row in with_quality_verdict(docs, rules).collect()
            }
        )
        >= 0.97
    )
    assert (
        learn_quality_rules(docs.repartition(5), training_labels.repartition(3))
        == rules
    )


def test_sequential_covering_recovers_conjunction_from_noisy_labels():
    rng = np.random.default_rng(3)
    train_features, test_features = (
        {name: rng.random(4000) for name in "xyz"} for _ in range(2)
    )

    def is_bad(features):
        return (features["x"] > 0.9) | (features["y"] > 0.6) & (features["z"] <= 0.3)

    rules = learn_rules(
        train_features, is_bad(train_features) ^ (rng.random(4000) < 0.02)
    )
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0)
            == is_bad(test_features)
        )
        > 0.97
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Condition("x", True, 5), Condition("x", False, 7))),
        Rule((Condition("x", True, 2),)),
    ]
    actual_df = create_df(spark, [(2,), (7,), (8,)], "x INT").select(
        "x", first_matching_rule(rules, {"x": col("x")})
    )
    assert_same_rows(actual_df, [(2, None), (7, "x > 5 and x <= 7"), (8, "x > 2")])


def test_quality_rules_handle_empty_labels_and_documents(spark, docs, training_labels):
    assert learn_quality_rules(docs, labels(spark, [])) == []
    assert learn_quality_rules(create_documents_df(spark, []), training_labels) == []
    assert (
        with_quality_verdict(create_documents_df(spark, []), rules=[]).collect() == []
    )


def test_classifier_generalizes_to_held_out_documents(docs, training_labels):
    model = fit_quality_model(docs, training_labels)
    scored_rows = with_quality_score(docs, model).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        held_out_accuracy({row.doc_id: row.score >= 0.7 for row in scored_rows}) >= 0.99
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )
    filtered_df = drop_low_quality(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(row.score >= 0.7 for row in scored_rows),
    )


def test_log_density_matches_multivariate_gaussian_formula(docs, training_labels):
    good_distribution = fit_quality_model(docs, training_labels).good
    features = compute_text_statistics(
        Texts.of(
            pa.array([text for _, text, quality in EXAMPLES[:N_TRAINING] if quality])
        )
    )
    centred = features - features.mean(axis=0)
    covariance = good_distribution.factor @ good_distribution.factor.T
    squared_distances = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
    )
    assert good_distribution.log_density(features) == pytest.approx(
        np.log(0.75) - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
    )


@pytest.mark.parametrize(
    "known, score", [([], 1.0), ([(1, 1)], 1.0), ([(4, 0), (8, 0)], 0.0)]
)
def test_class_without_training_examples_is_never_predicted(spark, docs, known, score):
    model = fit_quality_model(docs, labels(spark, known))
    assert {row.score for row in with_quality_score(docs, model).collect()} == {score}
    assert with_quality_score(create_documents_df(spark, []), model).collect() == []
