"""Format chats as prefix trees, so conversations with the same leading turns share those turns' tokens.

A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. Sorting conversations by their turns lists the leaves
of the corpus-wide prefix tree depth-first. That sequence is split into packs of bounded size, so a very frequent
first turn or conversation is simply repeated once per pack. A conversation with a unique first turn forms its
own tree, so it skips the global sort and is packed in the partition where its turns were grouped.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.bpe import text_encoder
from windrow.llm.columns import text_or_empty
from windrow.llm.texts import Texts, iter_runs
from windrow.llm.vocabulary import Vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LEARNED_ROLE = "assistant"
PACK_TOKENS = 8192

_PACK_SCHEMA = """
    tokens ARRAY<INT>, position_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>,
    nodes ARRAY<STRUCT<start: INT, end: INT, parent: INT, uses: INT, attends: ARRAY<STRUCT<start: INT, end: INT>>>>,
    conversations ARRAY<STRUCT<conv_id: LONG, last_node: INT>>
"""
_UNPACKED_SCHEMA = "conv_id LONG, formatted STRING, turns ARRAY<STRUCT<role: STRING, text: STRING>>, learned ARRAY<STRING>"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_CONVERSATION_BATCH_SIZE = 1024


def escape(text: str) -> str:
    """Insert a backslash into every `<|`. Already escaped ones get another, so escaping is reversible."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def pack_conversations(
    turns: DataFrame, vocabulary: Vocabulary, *, pack_tokens: int = PACK_TOKENS
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into packs for training with tree attention.

    tokens          each turn in the pack's trees once, depth-first; the two turn markers use the first unused ids
    position_ids    each token's position within its own conversations
    loss_mask       true for the tokens of assistant texts
    nodes           per turn: its token range, its `parent`, the number of conversations that share it (`uses`,
                    its loss weight), and the ranges that it `attends` to causally: its ancestors and itself
    conversations   each conversation's `conv_id` and `last_node`

    A conversation is one training example and is never split. Conversations longer than `pack_tokens` are packed
    separately, and their shared turns don't count toward the limit, so such a pack holds at most `pack_tokens` more
    tokens than its longest conversation. No pack contains more than `pack_tokens` conversations.

    Null texts and roles are treated as empty. Turns with the same number are all kept, ordered by role and text, and
    null turn numbers sort last. Rows with a null `conv_id` form one conversation. Other columns are ignored, and
    empty input produces no packs.
    """
    if vocabulary.separator:
        raise ValueError(
            "chat formatting needs a vocabulary whose tokens decode to the original text"
        )
    schema = StructType.fromDDL(_PACK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _PackBuilder()
        for conv_id, conversation in _tokenize(batches, vocabulary):
            if not pack.has_room(conversation, pack_tokens):
                yield pack.to_arrow(arrow_schema)
                pack = _PackBuilder()
            pack.add(conv_id, conversation)
        if pack.conversations:
            yield pack.to_arrow(arrow_schema)

    singleton_packs, shared_prefix_packs = (
        df.select("key.conv_id", "role", "text").mapInArrow(build_packs, schema)
        for df in _order_depth_first(_group_conversations(turns))
    )
    return singleton_packs.union(shared_prefix_packs)


def unpack_conversations(packs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns its `formatted` text, the `turns` parsed from it, and the texts selected by the loss mask as `learned`.
    """
    token_bytes = pa.array(
        [*vocabulary.spellings, TURN_START.encode(), TURN_END.encode()], pa.binary()
    )
    schema = StructType.fromDDL(_UNPACKED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, mask, nodes, conversations in zip(*batch.columns):
                decoded, mask = Texts.of(
                    token_bytes.take(tokens.values)
                ), mask.values.to_numpy(zero_copy_only=False)
                attended = (
                    nodes.values.field("attends")
                    .take(conversations.values.field("last_node"))
                    .to_pylist()
                )
                rows = [
                    conv | _read(decoded, mask, spans)
                    for conv, spans in zip(conversations.as_py(), attended)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return packs.select("tokens", "loss_mask", "nodes", "conversations").mapInArrow(
        unpack, schema
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    """Group turns into one row per conversation, with arrays of each turn's `role`, `text` and hash (`path`)."""
    sort_cols = [col("turn").isNull().alias("unnumbered"), "turn"]
    content_cols = [
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    ]
    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    # Wrap the id in a struct to make the join key null-safe.
    return (
        turns.groupBy(struct(col("conv_id").cast("long").alias("conv_id")).alias("key"))
        .agg(sort_array(collect_list(struct(*sort_cols, *content_cols))).alias("turns"))
        .select("key", "turns.role", "turns.text", path.alias("path"))
    )


def _order_depth_first(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conversations into those with no shared prefix, left in their partitions, and the rest, sorted by path."""
    trees = conversations.groupBy(get("path", 0)).agg(
        count("*").alias("leaves"), F.min("key").alias("key")
    )
    singleton_keys = trees.where("leaves = 1").select("key")
    singletons = conversations.join(singleton_keys, "key", "semi").sortWithinPartitions(
        "key"
    )
    return singletons, conversations.join(singleton_keys, "key", "anti").orderBy(
        "path", "key"
    )


def _read(tokens: Texts, mask: np.ndarray, spans: list[dict]) -> dict:
    def decode_span(start: int, end: int) -> str:
        return tokens.data[tokens.offsets[start] : tokens.offsets[end]].decode()

    formatted = "".join(decode_span(**span) for span in spans)
    target_texts = [
        unescape(decode_span(start + run_start, start + run_end))
        for start, end in (span.values() for span in spans)
        for run_start, run_end in iter_runs(mask[start:end])
        if mask[start + run_start]
    ]
    turns = [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
    return {"formatted": formatted, "turns": turns, "learned": target_texts}


@dataclass(frozen=True)
class _Turn:
    role: str
    text: str
    tokens: np.ndarray = field(compare=False)
    loss_mask: np.ndarray = field(compare=False)


@dataclass
class _PackBuilder:
    """Builds one pack's prefix trees. Conversations arrive depth-first, so only the latest `path` can be shared."""

    n_tokens: int = 0
    # For each node: its tokens, their position ids and their loss mask.
    by_token: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    path: list[tuple[_Turn, int]] = field(default_factory=list)

    def has_room(self, turns: list[_Turn], capacity: int) -> bool:
        token_counts = [len(turn.tokens) for turn in turns]
        n_shared = sum(token_counts[: self._shared(turns)])
        n_added = sum(token_counts) - n_shared
        # Exempt shared tokens when a new pack would also be over capacity and would only duplicate them.
        n_exempt = n_shared if min(self.n_tokens, n_shared + n_added) > capacity else 0
        fits = not n_added or self.n_tokens + n_added - n_exempt <= capacity
        return not self.conversations or (fits and len(self.conversations) < capacity)

    def add(self, conv_id: int, turns: list[_Turn]) -> None:
        del self.path[self._shared(turns) :]
        for turn in turns[len(self.path) :]:
            self._grow(turn)
        for _, node_index in self.path:
            self.nodes[node_index]["uses"] += 1
        self.conversations.append((conv_id, self.path[-1][1]))

    def to_arrow(self, schema: pa.Schema) -> pa.RecordBatch:
        values = [
            *map(np.concatenate, zip(*self.by_token)),
            self.nodes,
            self.conversations,
        ]
        return pa.record_batch([[value] for value in values], schema=schema)

    def _shared(self, turns: list[_Turn]) -> int:
        matches = [turn == path_turn for turn, (path_turn, _) in zip(turns, self.path)]
        return [*matches, False].index(False)

    def _grow(self, turn: _Turn) -> None:
        parent = self.path[-1][1] if self.path else None
        ancestors = self.nodes[parent]["attends"] if self.path else []
        start = self.n_tokens
        end = self.n_tokens + len(turn.tokens)
        follows_parent = ancestors and ancestors[-1][1] == start
        attention_spans = (
            [*ancestors[:-1], (ancestors[-1][0], end)]
            if follows_parent
            else [*ancestors, (start, end)]
        )
        position = sum(span_end - span_start for span_start, span_end in ancestors)
        self.n_tokens = end
        self.by_token.append(
            (
                turn.tokens,
                position + np.arange(end - start, dtype=np.int32),
                turn.loss_mask,
            )
        )
        self.path.append((turn, len(self.nodes)))
        self.nodes.append(
            {
                "start": start,
                "end": end,
                "parent": parent,
                "uses": 0,
                "attends": attention_spans,
            }
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[int, list[_Turn]]]:
    encode_texts = text_encoder(vocabulary)

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(ids, "<i4")
            for ids in encode_texts(pa.array(texts, pa.large_string())).to_pylist()
        )

    def build_turn(role: str, text: str, header: np.ndarray, body: np.ndarray) -> _Turn:
        parts = [[start_id], header, body, [start_id + 1], newline_ids]
        is_target = [part is body and role == LEARNED_ROLE for part in parts]
        return _Turn(
            role,
            text,
            np.concatenate(parts, dtype=np.int32),
            np.repeat(is_target, list(map(len, parts))),
        )

    start_id = len(vocabulary.spellings)
    newline_ids = next(encode(["\n"]))
    for batch in batches:
        for offset in range(0, len(batch), _CONVERSATION_BATCH_SIZE):
            rows = batch.slice(offset, _CONVERSATION_BATCH_SIZE).to_pylist()
            messages = (pair for row in rows for pair in zip(row["role"], row["text"]))
            parts = encode(
                [
                    part
                    for role, text in messages
                    for part in (f"{quote(role)}\n", escape(text))
                ]
            )
            for row in rows:
                yield row["conv_id"], [
                    build_turn(*pair, next(parts), next(parts))
                    for pair in zip(row["role"], row["text"])
                ]
