import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from windrow.llm import licenses
from windrow.llm.license_templates import COMMON_NAMES, NOTICES, OTHER_NAMES, Template
from windrow.llm.licenses import with_licenses


@pytest.mark.parametrize(
    "names",
    [COMMON_NAMES + OTHER_NAMES, (Template("x", "X"), Template("ab", "ab ab ab ab"))],
)
def test_license_names_match_consecutive_words(spark, names):
    rng = random.Random(1)
    fragments = [
        "CC BY",
        "cc",
        "by-NC",
        "GNU General",
        "general public",
        "Public\nLicense",
        "Apache",
        "MIT_",
        "license",
    ]
    fragments += ["é", "all rights", "Reserved."]
    texts = [
        rng.choice([" ", "; "]).join(rng.choices(fragments, k=rng.randint(1, 25)))
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "cc by cc by cc"),
        (300, "mİt license, émit license"),
        *edge_case_rows(),
    ]
    actual = with_licenses(
        with_conflicting_columns(create_documents_df(spark, rows)), names
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = brute_force.alphanumeric_words(row.text)
        expected = [
            (start, start + len(template_words), template_index, template.label, 1.0)
            for template_index, template in enumerate(names)
            for template_words in [tuple(brute_force.alphanumeric_words(template.text))]
            for start, window in enumerate(
                brute_force.windows(words, len(template_words))
            )
            if window == template_words
        ]
        assert (row.n_words, [tuple(match) for match in row.matches]) == (
            len(words),
            sorted(expected),
        )


@pytest.mark.parametrize("broadcast_words", [200_000, 120])
def test_notice_matching_tolerates_inserted_and_deleted_words(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(licenses, "_BROADCAST_WORDS", broadcast_words)
    rng, rows, expected = random.Random(2), [], {}
    for notice in NOTICES:
        words = brute_force.alphanumeric_words(notice.text)
        edited_words = [*words[:6], "small", "addition", *words[6:14], *words[15:]]
        for passage, is_match in (
            (words, True),
            (edited_words, True),
            (words[:9], False),
            (words[12:] + words[:12], False),
        ):
            expected[len(rows)] = [
                (20, 20 + len(passage), notice.label, passage == words)
            ] * is_match
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, 20)} {' '.join(passage)} {generate_text(rng, 40)}",
                )
            )
    actual = {
        row.doc_id: [
            (match.first_word, match.end_word, match.label, match.similarity == 1)
            for match in row.matches
        ]
        for row in with_licenses(create_documents_df(spark, rows), NOTICES).collect()
    }
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert with_licenses(create_documents_df(spark, [])).collect() == []
