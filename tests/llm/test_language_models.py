import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from windrow.llm import context_model
from windrow.llm.context_model import (
    ContextModel,
    train_context_model,
    with_code_length,
)
from windrow.llm.mixer import Mixer, log_odds_and_evidence
from windrow.llm.unigrams import with_unigram_score


def generate_corpus(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return list(
        enumerate(generate_text(rng, rng.randint(20, 300)) for _ in range(count))
    )


def text_to_events(
    text: str | None, order: int = context_model.MAX_ORDER
) -> np.ndarray:
    data = b"\xfe" * order + brute_force.lower(text).encode() + b"\xff"
    return np.array(
        [
            int.from_bytes(window, "little")
            for window in brute_force.windows(data, order + 1)
        ],
        np.uint64,
    )


@pytest.fixture(scope="module")
def model(spark) -> ContextModel:
    return train_context_model(
        with_conflicting_columns(
            create_documents_df(spark, [*generate_corpus(1, 400), *edge_case_rows()])
        )
    )


@pytest.mark.parametrize(
    "rows",
    [[*generate_corpus(2, 60), *edge_case_rows()], [(3, "not trained on")], []],
    ids=len,
)
def test_unigram_scores_match_brute_force(spark, rows):
    tokenized_docs = [
        (doc_id, [*brute_force.whitespace_words(brute_force.lower(text)), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id % 3
        for token in tokens
    )
    total = counts.total()

    def score(tokens: list) -> float:
        return sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )

    actual_df = with_unigram_score(
        with_conflicting_columns(create_documents_df(spark, rows)),
        col("doc_id") % 3 != 0,
    )
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score(tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert_same_rows(
        actual_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score"
        ),
        expected,
    )


def test_code_length_equals_sum_of_byte_costs(spark, model, monkeypatch):
    monkeypatch.setattr(context_model, "_SLICE_BYTES", 5000)
    rows = [*generate_corpus(3, 30), *edge_case_rows(4)]
    actual = with_code_length(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        costs = model.costs(text_to_events(row.text))
        assert (row.bits, row.bits_per_byte) == pytest.approx(
            (costs.sum(), costs.mean())
        )


@pytest.mark.parametrize("context", [b"kalo", b"mi, ", b"????"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert (0.5 ** model.costs(events)).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_code_length_is_close_to_source_entropy(model):
    text = generate_text(random.Random(5), 3000)
    untrained_model = ContextModel(
        model.contexts, model.counts, Mixer(model.contexts.max_order + 1)
    )
    bits_per_byte = model.costs(text_to_events(text)).mean()
    # For each word, `generate_text` samples a length (2 bits), an average of 2.5 syllables out of 12, and a separator (0.8 bits).
    entropy = 3000 * (2 + 2.5 * math.log2(12) + 0.8) / len(text.encode())
    assert bits_per_byte < min(
        1.05 * entropy, untrained_model.costs(text_to_events(text)).mean()
    )
    assert model.costs(text_to_events(text[::-1])).mean() > 3 * bits_per_byte


def bits_with_contexts(text: str, max_order: int) -> list[tuple[int, int, list[tuple]]]:
    data = b"\xfe" * max_order + brute_force.lower(text).encode() + b"\xff"
    return [
        (
            data[pos] >> shift & 1,
            bit_prefix,
            [(data[pos - order : pos], bit_prefix) for order in range(max_order + 1)],
        )
        for pos in range(max_order, len(data))
        for shift in range(7, -1, -1)
        for bit_prefix in [(data[pos] | 256) >> shift + 1]
    ]


@pytest.mark.parametrize("max_order", [context_model.MAX_ORDER, 5])
def test_rare_and_unseen_contexts_use_exact_counts(spark, monkeypatch, max_order):
    monkeypatch.setattr(context_model, "_SHARD_EVENTS", 5000)
    # Generate synthetic texts from random characters so that nearly every high-order context is rare.
    rng = random.Random(6)
    alphabet = [*map(chr, range(128)), *"αβγδεζηθ"]
    rows = [(doc_id, "".join(rng.choices(alphabet, k=1000))) for doc_id in range(10)]
    trained_model = train_context_model(
        create_documents_df(spark, rows[:8]), max_order=max_order
    )
    training_counts = Counter(
        (key, bit)
        for _, text in rows[:8]
        for bit, _, keys in bits_with_contexts(text, max_order)
        for key in keys
    )

    def compute_code_length(text: str) -> float:
        bits, bit_prefixes, keys = zip(*bits_with_contexts(text, max_order))
        counts = [
            [
                [training_counts[key, bit] for key in order_keys]
                for order_keys in zip(*keys)
            ]
            for bit in (0, 1)
        ]
        log_odds, evidence = log_odds_and_evidence(
            *np.reshape(counts, (2, max_order + 1, -1, 8))
        )
        return trained_model.mixer.costs(
            np.reshape(bits, (-1, 8)),
            np.reshape(bit_prefixes, (-1, 8)),
            log_odds,
            evidence,
        ).sum()

    actual = (
        with_code_length(create_documents_df(spark, rows), trained_model)
        .select("doc_id", "bits")
        .collect()
    )
    assert dict(actual) == pytest.approx(
        {doc_id: compute_code_length(text) for doc_id, text in rows}
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_context_model(
        create_documents_df(
            spark, [*edge_case_rows(), *generate_corpus(1, 400)]
        ).repartition(7)
    )
    assert sorted(retrained_model.counts.collect()) == sorted(model.counts.collect())
    assert retrained_model.mixer.parameters == pytest.approx(model.mixer.parameters)


def test_model_trained_on_empty_corpus_gives_eight_bits_per_byte(spark):
    empty_model = train_context_model(create_documents_df(spark, []))
    assert with_code_length(
        create_documents_df(spark, [(1, "text")]), empty_model
    ).first().bits_per_byte == pytest.approx(8)
    assert with_code_length(create_documents_df(spark, []), empty_model).collect() == []
