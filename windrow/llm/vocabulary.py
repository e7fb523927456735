"""A byte-pair encoding (BPE) vocabulary that encodes each word by dynamic programming over its prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's concatenated text yields the same two tokens. Each prefix of a word therefore has exactly one possible last
token, the one that ends there and is compatible with the last token of the preceding prefix. This avoids
replaying merges.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import ahocorasick
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from windrow.sources.files import FileSystemClient

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level vocabularies map these bytes to the same code point, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(
        sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 256
    )
}
# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Below this code point, casing, composition and character classes are the same in all Unicode versions.
_FIRST_COMBINING_CHAR = "\u0300"
# Symbols 0 to 255 are bytes, and 256 to 511 are their end-of-word variants.
_N_SYMBOLS = 512


class Vocabulary:
    """A byte-level BPE model parsed from a `tokenizers` JSON file, with or without an end-of-word suffix.

    Tokens are indexed internally in merge order. `ids` maps these indices to the file's token ids.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        _require_supported(model["type"] == "BPE", "a model other than BPE")
        for option in "dropout", "continuing_subword_prefix", "ignore_merges":
            _require_supported(not model.get(option), option)
        for option in "single_word", "lstrip", "rstrip", "normalized":
            _require_supported(
                not any(token[option] for token in spec["added_tokens"]),
                f"added tokens with {option}",
            )

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        _require_supported(
            not any(" " in token for token in self.special_ids),
            "added tokens with spaces",
        )
        self.separator, self.spellings = _build_decode_table(
            model["vocab"], self.special_ids, spec["decoder"]
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ]
        self._word_pattern = _word_pattern(
            _get_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        self._library = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._word_end = 256 if suffix else 0

        ranks = _CHAR_TO_BYTE | (
            {char + suffix: 256 + byte for char, byte in _CHAR_TO_BYTE.items()}
            if suffix
            else {}
        )
        self._parts: list[tuple[int, int] | None] = [None] * _N_SYMBOLS
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            _require_supported(
                left in ranks and right in ranks and left + right not in ranks,
                "merges out of order",
            )
            ranks[left + right] = len(self._parts)
            self._parts.append((ranks[left], ranks[right]))
        _require_supported(
            ranks.keys() <= model["vocab"].keys(), "a vocabulary that lacks some bytes"
        )
        self.ids = {token: model["vocab"][name] for name, token in ranks.items()}
        self._merged = {pair: token for token, pair in enumerate(self._parts) if pair}
        self._automaton = self._build_automaton()

    def words(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize a text that contains no special tokens."""
        if not text.isascii() and max(text) >= _FIRST_COMBINING_CHAR:
            normalizer, pre_tokenizer = self._library
            parts = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            return [bytes(map(_CHAR_TO_BYTE.get, word)) for word, _ in parts]
        for normalize in self._normalizers:
            text = normalize(text)
        return [word.encode() for word in self._word_pattern.findall(text)]

    def encode_word(
        self, word: bytes, is_compatible: Callable[[int, int], bool]
    ) -> list[int]:
        """Encode a word from `words` as token ids. `is_compatible` is the `compatible` method, optionally cached."""
        symbols = word[:-1].decode("latin-1") + chr(word[-1] + self._word_end)
        last_tokens: list[tuple[int, int] | None] = [None] * len(symbols)
        for end, match in self._automaton.iter(symbols):
            if last_tokens[end] is None:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens[end] = match
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(self.ids[token])
            end -= length
        return ids[::-1]

    def compatible(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Return True if no merge ranked earlier than `before` would cross the boundary between two tokens.

        Merges at the boundary are undone in reverse order. Each must take priority over the cross-boundary merge
        that was available at that step. Ties go to the leftmost merge.
        """
        while self._merged.get((left, right), before) >= before:
            if max(left, right) < _N_SYMBOLS:
                return True
            if left > right:
                before, left = left, self._parts[left][1]
            else:
                before, right = right + 1, self._parts[right][0]
        return False

    def _build_automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton that finds the tokens ending at each position, among those BPE can form."""
        symbols = {token: chr(token) for token in range(_N_SYMBOLS)}
        for (left, right), token in self._merged.items():
            if (
                left in symbols
                and right in symbols
                and self.compatible(left, right, before=token)
            ):
                symbols[token] = symbols[left] + symbols[right]
        automaton = ahocorasick.Automaton()
        for token, token_symbols in symbols.items():
            automaton.add_word(token_symbols, (token, len(token_symbols)))
        automaton.make_automaton()
        return automaton


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a URI or local path. Relative paths resolve against `TOKENIZER_DIR`, if set."""
    if ":/" not in path:
        path = "file://" + os.path.abspath(
            os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        )
    return Vocabulary(FileSystemClient(spark, path).read_text(path))


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"the tokenizer file uses {feature}, which is not supported")


def _get_steps(spec: dict | None, steps_key: str) -> list[dict]:
    return [] if spec is None else spec.get(steps_key, [spec])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Replace" and (step["pattern"], step["content"]) == (
        {"Regex": r"\s+"},
        " ",
    ):
        return partial(_compile_fast_pattern(r"\s+").sub, " ")
    _require_supported(step["type"] in ("NFC", "Lowercase"), f"the normalizer {step}")
    return partial(unicodedata.normalize, "NFC") if step["type"] == "NFC" else str.lower


def _word_pattern(steps: list[dict]) -> re.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _compile_fast_pattern(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return _compile_fast_pattern(pattern)
    raise ValueError(
        f"the tokenizer file uses the pre-tokenizers {steps}, which are not supported"
    )


def _compile_fast_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern for the faster `re` engine, expanding its character classes up to `_FIRST_COMBINING_CHAR`."""
    stable_chars = "".join(map(chr, range(ord(_FIRST_COMBINING_CHAR))))
    stable_chars += stable_chars.lower()

    def expand_char_class(class_match: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(class_match[0], stable_chars)))}{_FIRST_COMBINING_CHAR}]"

    return re.compile(
        re.sub(r"\[(?:\\.|[^]])*\]|\\[pP]\{\w+\}|\\[^bBAZ]", expand_char_class, pattern)
    )


def _build_decode_table(
    ids: dict[str, int], special_ids: dict[str, int], decoder: dict | None
) -> tuple[bytes, list[bytes]]:
    """Return the token separator and the decoded bytes for each id. Without a decoder, token strings are used as is."""
    _require_supported(
        decoder is None or decoder["type"] == "ByteLevel", f"the decoder {decoder}"
    )
    by_id = {
        token: bytes(map(_CHAR_TO_BYTE.get, name)) if decoder else name.encode()
        for name, token in ids.items()
    }
    by_id |= {token: name.encode() for name, token in special_ids.items()}
    return b"" if decoder else b" ", [
        by_id.get(token) for token in range(max(by_id) + 1)
    ]
