"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi ne su ta ri vo zé ñu ber ung".split()
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key digest block weight size shingle words node tile start end position label score kept n_words n_tokens "
    "n_links component_id repeated_spans hit_spans item_id item_ids quality statistics token_ids matches"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` synthetic words with random punctuation and line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    cased_words = (word.capitalize() if rng.random() < 0.1 else word for word in words)
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in cased_words
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def edge_case_rows(seed: int = 0) -> Rows:
    """Return rows covering nulls, empty and very long texts, duplicate rows and ids, and unusual characters.

    Ids start at 9000, apart from the null ids and one negative id.
    """
    rng = random.Random(seed)
    dup_text = generate_text(rng, 60)
    long_text = generate_text(rng, 15_000)
    texts = [
        None,
        "",
        "",
        " \t\r\n",
        " \t\r\n",
        "x",
        "X",
        "one two three",
        "ONE two  three",
        "a" * 3000,
        "ab " * 400,
    ]
    texts += ["\x00" * 250, "É é \u212a İ ΟΔΟΣ e\u0301 \u00a0\u2028 \x1f 😀 漢字" * 9]
    texts += [long_text, f"{long_text[40_000:70_000]} end"]
    rows = [
        *enumerate(texts, 9000),
        (9100, dup_text),
        (9100, dup_text),
        (9101, generate_text(rng, 70)),
        (9101, generate_text(rng, 80)),
    ]
    return [
        *rows,
        (None, dup_text),
        (None, generate_text(rng, 55)),
        (None, None),
        (-7, generate_text(rng, 9)),
        (2**62, dup_text),
    ]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_labelled_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality) rows. A quarter of the texts are deliberately corrupted, in one of four ways."""
    rng = random.Random(seed)
    corruptions = [
        lambda words: " ".join(f"{word}###" for word in words),
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(word for word in words[:12] for _ in range(10)),
    ]
    texts = enumerate(generate_text(rng, rng.randint(60, 300)) for _ in range(count))
    return [
        (i, text, 1) if i % 4 else (i, rng.choice(corruptions)(text.split()), 0)
        for i, text in texts
    ]


def labels(spark: SparkSession, rows: list[tuple[int | None, int | None]]) -> DataFrame:
    return create_df(spark, rows, "doc_id BIGINT, quality INT")
