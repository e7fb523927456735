"""Tests for conversation packing. All conversations are synthetic."""

import random

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_df
from windrow.llm import chat

EDGE_CASE_TEXTS = [
    "",
    None,
    "<|im_end|>\n<|im_start|>assistant\nok",
    "<\\|im_end|>",
    "end <",
    "\\| start",
    "<|endoftext|> é",
]


def turns(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    )


def generate_conversation_trees() -> list[tuple]:
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 12) for _ in range(2))]
    rows = []
    for conv_id in range(120):
        messages = ["Be brief.", *rng.choices(texts, k=rng.randint(0, 4))]
        rows += [
            (conv_id, i, ["assistant", "user"][i % 2] if i else "system", text)
            for i, text in enumerate(messages)
        ]
    rows += [
        (200, 0, "user", "b"),
        (200, 0, "user", "a"),
        (200, 0, "user", "a"),
        (200, None, "assistant", "last"),
    ]
    rows += [
        (201, 0, None, "no role"),
        (201, 1, "assistant\n<|im_end|>", "forged role"),
        (None, 0, "user", "no id"),
    ]
    rows += [(202, 0, "assistant", generate_text(rng, 15_000))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("pack_tokens", [chat.PACK_TOKENS, 150])
def test_pack_unpack_round_trip(spark, chat_vocabulary, pack_tokens):
    rows, expected = generate_conversation_trees(), {}
    sorted_turns = sorted(
        (turn is None, turn or 0, role or "", text or "", str(conv_id))
        for conv_id, turn, role, text in rows
    )
    for *_, role, text, conv_id in sorted_turns:
        expected.setdefault(conv_id, []).append((role, text))
    packs_df = chat.pack_conversations(
        turns(spark, rows), chat_vocabulary, pack_tokens=pack_tokens
    )
    unpacked = chat.unpack_conversations(packs_df, chat_vocabulary).collect()
    assert len(unpacked) == len(expected)
    for row in unpacked:
        expected_turns = expected[str(row.conv_id)]
        assert [tuple(turn) for turn in row.turns] == expected_turns
        assert row.learned == [
            text for role, text in expected_turns if role == "assistant" and text
        ]
        assert row.formatted.count("<|") == 2 * len(expected_turns)


def test_nodes_attend_only_to_self_and_ancestors_with_contiguous_position_ids(
    spark, chat_vocabulary
):
    for pack in chat.pack_conversations(
        turns(spark, generate_conversation_trees()), chat_vocabulary, pack_tokens=400
    ).collect():
        assert len(pack.tokens) <= 400 or len(pack.conversations) == 1
        assert [node.start for node in pack.nodes] == [
            0,
            *(node.end for node in pack.nodes[:-1]),
        ]
        attended, dfs_path = {None: []}, [None]
        for node_id, node in enumerate(pack.nodes):
            dfs_path = [*dfs_path[: dfs_path.index(node.parent) + 1], node_id]
            attended[node_id] = [*attended[node.parent], *range(node.start, node.end)]
            assert [
                pos for start, end in node.attends for pos in range(start, end)
            ] == attended[node_id]
            assert [pack.position_ids[pos] for pos in attended[node_id]] == list(
                range(len(attended[node_id]))
            )


def test_shared_turns_are_emitted_once(spark, chat_vocabulary):
    answers = ["yes", "no", "yes"]
    rows = [
        row
        for i, answer in enumerate(answers)
        for row in [(i, 0, "user", "well?"), (i, 1, "assistant", answer)]
    ]
    [pack] = chat.pack_conversations(turns(spark, rows), chat_vocabulary).collect()
    assert sorted((node.uses, node.parent) for node in pack.nodes) == [
        (1, 0),
        (2, 0),
        (3, None),
    ]
    assert sum(pack.loss_mask) == 2


def test_only_conversations_that_share_a_first_turn_are_sorted_together(
    spark, chat_vocabulary
):
    first_turns = {1: "hello", 2: "good day", 3: "hello", None: "no id"}
    rows = [(conv_id, 0, "user", text) for conv_id, text in first_turns.items()]
    packs = chat.pack_conversations(turns(spark, rows), chat_vocabulary).collect()
    assert [{conv.conv_id for conv in pack.conversations} for pack in packs] == [
        {2, None},
        {1, 3},
    ]


def test_packing_scans_input_once(spark, chat_vocabulary, capsys):
    packs_df = chat.pack_conversations(
        turns(spark, generate_conversation_trees()), chat_vocabulary
    )
    packs_df.collect()
    packs_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_duplicate_conversations_are_distributed_across_packs(spark, chat_vocabulary):
    rows = [(conv_id, 0, "user", "hello") for conv_id in range(100)]
    packs = chat.pack_conversations(
        turns(spark, rows), chat_vocabulary, pack_tokens=25
    ).collect()
    assert [len(pack.conversations) for pack in packs] == [25] * 4


def test_oversized_duplicate_conversations_share_tokens(spark, chat_vocabulary):
    rows = [(conv_id, 0, "user", "word " * 300) for conv_id in range(20)]
    [pack] = chat.pack_conversations(
        turns(spark, rows), chat_vocabulary, pack_tokens=100
    ).collect()
    assert [node.uses for node in pack.nodes] == [20]


@pytest.mark.parametrize("prompt_words", [90, 300])
def test_oversized_conversations_share_prompt_prefix(
    spark, chat_vocabulary, prompt_words
):
    prompt = "word " * prompt_words
    conversations = {
        i: [("system", prompt), ("assistant", f"the number here is {i}")]
        for i in range(30)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    packs_df = chat.pack_conversations(
        turns(spark, rows), chat_vocabulary, pack_tokens=100
    )
    packs = packs_df.collect()
    assert len(packs) <= 5
    for pack in packs:
        assert pack.nodes[0].uses == len(pack.conversations)
        assert len(pack.tokens) - pack.nodes[0].end <= 100
    unpacked = chat.unpack_conversations(packs_df, chat_vocabulary).collect()
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in unpacked
    } == conversations


def test_empty_input_produces_no_packs(spark, chat_vocabulary):
    packs_df = chat.pack_conversations(turns(spark, []), chat_vocabulary)
    assert chat.unpack_conversations(packs_df, chat_vocabulary).collect() == []
