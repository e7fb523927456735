import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from windrow.llm import decontamination
from windrow.llm.decontamination import drop_contaminated, with_contamination
from windrow.operators import skew


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id BIGINT, text STRING")
    )


def generate_contaminated_corpus() -> tuple[list, list]:
    rng = random.Random(1)
    texts = [generate_text(rng, n_words) for n_words in (4, 9, 10, 11, 25, 40, 40)]
    items = [
        *enumerate(texts),
        (20, "X"),
        (21, "two, THREE"),
        (22, "ab " * 12),
        (23, texts[5]),
        (3, texts[3]),
    ]
    items += [(24, None), (25, "?!"), (None, "e\u0301 \u00a0\u2028")]
    quotes = [
        rng.choice([text, text.upper(), apply_random_edits(rng, text, 1), text[15:]])
        for text in rng.choices(texts, k=90)
    ]
    doc_texts = [
        f"{generate_text(rng, rng.choice([0, 30]))} {quote} - {generate_text(rng, rng.choice([0, 30]))}"
        for quote in quotes
    ]
    return [
        *enumerate(
            [*doc_texts, " ".join(texts), *(generate_text(rng, 50) for _ in range(20))]
        ),
        *edge_case_rows(),
    ], items


def assert_matches_brute_force(spark, rows, items, width=10, min_containment="1"):
    input_dfs = with_conflicting_columns(
        create_documents_df(spark, rows)
    ), create_benchmark_df(spark, items)
    actual = with_contamination(
        *input_dfs, window_words=width, min_containment=float(min_containment)
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        hit_positions, item_ids = brute_force.find_contamination(
            row.text, items, width, min_containment
        )
        assert row.n_words == len(brute_force.alphanumeric_words(row.text))
        assert ([tuple(span) for span in row.hit_spans], row.item_ids) == (
            brute_force.positions_to_spans(hit_positions),
            item_ids,
        )


@pytest.mark.parametrize("width, share", [(10, "1"), (2, "1"), (22, "0.7")])
def test_hits_match_brute_force(spark, width, share):
    assert_matches_brute_force(spark, *generate_contaminated_corpus(), width, share)


def test_hits_match_brute_force_when_benchmark_exceeds_filter_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 0)
    monkeypatch.setattr(skew, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(skew, "_MIN_HOT_ROWS", 1)
    assert_matches_brute_force(spark, *generate_contaminated_corpus())


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b")]), ([(1, "a b"), (2, None)], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_only_contaminated_rows_are_dropped(spark):
    item = "a b c d e f g h i j k"
    rows = [
        (1, f"so {item}"),
        (1, "same id"),
        (2, item[:17]),
        (None, item[2:]),
        (None, None),
        (2, item[:17]),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [rows[1], rows[2], rows[4], rows[5]]
    )
