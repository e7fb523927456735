import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from windrow.llm.repeats import remaining_bytes, remove_repeats, with_repeated_spans
from windrow.llm.suffix_levels import TieredSuffixIndex


def assert_matches_brute_force(spark, rows, min_length=100, **options):
    actual = with_repeated_spans(
        with_conflicting_columns(create_documents_df(spark, rows)),
        min_length=min_length,
        **options,
    )
    actual = actual.select(
        "doc_id", "text", "repeated_spans", remaining_bytes(col("repeated_spans"))
    ).collect()
    repeated_by_doc = brute_force.find_repeated_bytes(rows, min_length)
    assert len(actual) == len(rows)
    for doc_id, text, spans, remaining in actual:
        repeated_positions = repeated_by_doc[doc_id, text]
        assert [tuple(span) for span in spans] == brute_force.positions_to_spans(
            repeated_positions
        )
        assert remaining == bytes(
            byte
            for pos, byte in enumerate((text or "").encode())
            if pos not in repeated_positions
        )


@pytest.mark.parametrize(
    "length, batch_pieces", [(100, 1024), (100, 3), (17, 50), (1, 1024)]
)
def test_repeated_spans_match_brute_force(spark, length, batch_pieces):
    rng = random.Random(length)
    texts = [generate_text(rng, rng.randint(5, 150)) for _ in range(40)]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        partial_duplicate = (
            generate_text(rng, 8)
            + source[start : start + rng.randint(85, 130)]
            + generate_text(rng, 8)
        )
        texts.append(
            rng.choice(
                [
                    source,
                    apply_random_edits(rng, source, 2),
                    partial_duplicate,
                    partial_duplicate,
                ]
            )
        )
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows()], length, batch_pieces=batch_pieces
    )


def test_handles_boilerplate_shared_across_documents(spark):
    rng = random.Random(5)
    line = generate_text(rng, 11)
    passage = generate_text(rng, 25)
    fillers = [generate_text(rng, 6) for _ in range(150)]
    texts = [
        "|".join(
            [
                rng.choice(fillers),
                line,
                rng.choice(fillers),
                passage,
                rng.choice(fillers),
            ]
        )
        for _ in range(1500)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_matches_require_min_length_within_one_document(spark):
    text = "".join(f"{number:03}," for number in range(50))
    assert_matches_brute_force(
        spark,
        [
            (1, text[:100]),
            (2, text[100:]),
            (3, text[50:150]),
            (4, f"<{text[:99]}>"),
            (5, f"<{text[:100]}>"),
        ],
    )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    passage = "".join(f"{number:03}," for number in range(30))
    # In UTF-8, the characters before the passage share their last byte, and those after it share their first three bytes.
    rows = [(1, f"aé{passage}😀b"), (2, f"c©{passage}😁d"), (3, None), (4, passage)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [rows[0], (2, "cd"), (3, None), (4, "")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_suffix_index_levels_stay_sorted_and_merge_geometrically():
    rng = random.Random(6)
    index = TieredSuffixIndex(depth=9)
    seen = set()
    for _ in range(60):
        text = bytes(rng.choices(b"\x00 \xff", k=400))
        expected = []
        for window in brute_force.windows(text, 9):
            expected.append(window in seen)
            seen.add(window)
        assert index.add(text, np.arange(len(expected))).tolist() == expected
        size_tiers = [len(level).bit_length() for level in index.levels]
        assert size_tiers == sorted(set(size_tiers), reverse=True)
    assert sum(map(len, index.levels)) == len(seen)
    for level in index.levels:
        prefixes = [level.text[start : start + 9] for start in level.starts]
        assert prefixes == sorted(prefixes)
