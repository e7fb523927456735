import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from windrow.llm import bpe, plans
from windrow.llm.vocabulary import Vocabulary, load_vocabulary

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "</w>",
        "'s",
        "'LL",
        "the",
        "ing",
        "123",
    ),
    *" \t\n\x1c\x85\xa0  \u3000   aaeé\u0301\u0300Σςİß!!..'😀漢가",
]


def read_tokenizer_spec(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_encoding_matches_reference(spec: str, texts: list[str]) -> None:
    expected = [
        packed(enc.ids)
        for enc in Tokenizer.from_str(spec).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encode = bpe.text_encoder(Vocabulary(spec))
    actual = [
        ids
        for i in range(0, len(texts), 200)
        for ids in encode(pa.array(texts[i : i + 200])).to_pylist()
    ]
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected, strict=True)
        if ids != expected_ids
    ] == []


@pytest.fixture(params=[plans.DOCUMENT_TOKENIZER, plans.CHAT_TOKENIZER])
def name(request) -> str:
    return request.param


def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    reference = Tokenizer.from_str(read_tokenizer_spec(name))
    vocabulary = load_vocabulary(spark, name)
    rows = [
        *enumerate(generate_text(rng, 80) for _ in range(30)),
        (50, "ab" * 40_000),
        (51, "".join(FRAGMENTS)),
        *edge_case_rows(),
    ]
    result_df = bpe.with_decoded_text(
        bpe.with_token_ids(
            with_conflicting_columns(create_documents_df(spark, rows)), vocabulary
        ),
        vocabulary,
    )
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(ids),
            packed(ids),
            reference.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_tokens", "token_ids", "decoded"), expected
    )


def test_encoding_matches_reference_for_edge_cases_and_unicode_blocks(
    name, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 50_000)
    rng = random.Random(2)
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 11),
        *range(0xE000, 0x20000, 37),
    ]
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(6000)]
    assert_encoding_matches_reference(
        read_tokenizer_spec(name),
        [*texts, *(f"a{char}1 {char}  {char}! " for char in map(chr, code_points))],
    )


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_reference_for_random_merges_with_unreachable_tokens(seed):
    rng, spec = random.Random(seed), json.loads(
        read_tokenizer_spec(plans.CHAT_TOKENIZER)
    )
    vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            tokens.append(left + right)
            merges.append([left, right])
    spec |= {
        "model": spec["model"] | {"vocab": vocab, "merges": merges},
        "added_tokens": [],
    }
    assert_encoding_matches_reference(
        json.dumps(spec),
        ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(500)],
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, name):
    rng = random.Random(3)
    reference = Tokenizer.from_str(read_tokenizer_spec(name))
    id_sequences = [
        [],
        [4_000_000_000],
        [70, 99_999, 71],
        *(rng.choices(range(90, 256), k=6) for _ in range(300)),
    ]
    tokens_df = create_df(
        spark,
        [(-1, None), *enumerate(map(packed, id_sequences))],
        "id INT, token_ids BINARY",
    )
    expected = [
        (-1, ""),
        *enumerate(reference.decode_batch(id_sequences, skip_special_tokens=False)),
    ]
    assert_same_rows(
        bpe.with_decoded_text(tokens_df, load_vocabulary(spark, name)).select(
            "id", "decoded"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, chat_vocabulary, rows):
    result_df = bpe.with_token_ids(
        create_documents_df(spark, rows), chat_vocabulary, decode=True
    )
    assert_same_rows(
        result_df.select("token_ids", "n_tokens", "decoded"), [(b"", 0, "")] * len(rows)
    )


def test_rejects_unsupported_tokenizers():
    spec = json.loads(read_tokenizer_spec(plans.CHAT_TOKENIZER)) | {
        "normalizer": {"type": "NFKD"}
    }
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(json.dumps(spec))
