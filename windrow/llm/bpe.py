"""Byte-pair encoding and decoding of DataFrames, matching the output of the `tokenizers` library.

Ids are stored as little-endian unsigned 32-bit integers in a binary column, the layout that trainers memory-map.
Each task splits its texts at spaces and encodes each distinct chunk once (see `vocabulary`). No shuffle is needed.
"""

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8

from windrow.llm.columns import text_or_empty, with_struct_fields
from windrow.llm.texts import Texts, counts_to_offsets, slice_batches
from windrow.llm.vocabulary import Vocabulary

_SLICE_BYTES = 3 << 20
_MEMO_BYTES = 24 << 20
_COMPUTE_BATCH_SIZE = 1 << 14
_MAX_CACHED_PAIRS = 1 << 17
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
# This byte never occurs in a word, so it distinguishes a special token from a word with the same text.
_SPECIAL_TOKEN_MARKER = b"\xff"

_ArrayTransform = Callable[[pa.Array], pa.Array]


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, *, decode: bool = False
) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`, without truncation, padding or added special tokens.

    With `decode`, the same task also adds the `decoded` column, as `with_decoded_text` would.

    Special tokens that appear literally in a text map to their ids. Null and empty texts have no tokens, and invalid
    UTF-8 is treated as U+FFFD. Runtime is linear in text length, even for text without spaces. Duplicate rows get
    identical results, conflicting columns are replaced, and empty input produces empty output.
    """
    field_names = ["token_ids", "decoded"] if decode else ["token_ids"]

    @arrow_udf(", ".join(f"{name} BINARY" for name in field_names))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(vocabulary)
        decoder = _build_id_decoder(vocabulary)
        for ids in map(encoder, slice_batches(batches, max_bytes=_SLICE_BYTES)):
            yield pa.StructArray.from_arrays(
                [ids, decoder(ids)] if decode else [ids], field_names
            )

    encoded_df = with_struct_fields(
        docs, encode(make_valid_utf8(text_or_empty())), *field_names
    )
    result_df = encoded_df.withColumn("n_tokens", expr("length(token_ids) div 4"))
    return (
        result_df.withColumn("decoded", _to_valid_utf8(col("decoded")))
        if decode
        else result_df
    )


def with_decoded_text(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, including special tokens.

    Null and empty ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_id_decoder(vocabulary), slice_batches(batches))

    return rows.withColumn("decoded", _to_valid_utf8(decode("token_ids")))


def text_encoder(vocabulary: Vocabulary) -> _ArrayTransform:
    """Build a function that encodes texts as packed token ids, with bounded caches of chunks, words and pairs."""
    is_compatible = lru_cache(_MAX_CACHED_PAIRS)(vocabulary.compatible)
    special_ids = {
        _SPECIAL_TOKEN_MARKER + token.encode(): [token_id]
        for token, token_id in vocabulary.special_ids.items()
    }
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )

    def pretokenize(chunk: str) -> list[bytes]:
        parts = iter(special_pattern.split(chunk))
        words = vocabulary.words(next(parts))
        for token in parts:
            words += [
                _SPECIAL_TOKEN_MARKER + token.encode(),
                *vocabulary.words(next(parts)),
            ]
        return words

    @_memoize
    def encode_words(words: pa.Array) -> pa.Array:
        id_lists = (
            special_ids.get(word) or vocabulary.encode_word(word, is_compatible)
            for word in words.to_numpy(False)
        )
        return pa.array(
            [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.binary()
        )

    @_memoize
    def encode_chunks(chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string())
        dtype = pa.list_(pa.large_binary())
        batches = (
            texts[i : i + _COMPUTE_BATCH_SIZE].to_numpy(False)
            for i in range(0, len(texts), _COMPUTE_BATCH_SIZE)
        )
        words = pa.chunked_array(
            [pa.array(list(map(pretokenize, batch)), dtype) for batch in batches], dtype
        ).combine_chunks()
        return _join_parts(encode_words(words.values), words.offsets)

    def encode(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        offsets = _chunk_offsets(texts)
        return _join_parts(
            encode_chunks(Texts(texts.data, offsets).to_arrow()),
            np.searchsorted(offsets, texts.offsets),
        )

    return encode


def _build_id_decoder(vocabulary: Vocabulary) -> _ArrayTransform:
    token_bytes = pa.array([*vocabulary.spellings, None], pa.binary())

    def decode(column: pa.Array) -> pa.Array:
        packed = Texts.of(column)
        tokens = token_bytes.take(
            np.minimum(np.frombuffer(packed.data, "<u4"), len(token_bytes) - 1)
        )
        offsets = counts_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            packed.offsets // 4
        ]
        return _join_parts(tokens.drop_null(), offsets, vocabulary.separator)

    return decode


def _memoize(compute: _ArrayTransform) -> _ArrayTransform:
    """Cache the result for each distinct value, clearing the cache when it exceeds `_MEMO_BYTES`."""
    empty_cache = cache_keys, results = pa.array([], pa.large_binary()), pa.array(
        [], pa.binary()
    )

    def look_up(values: pa.Array) -> pa.Array:
        nonlocal cache_keys, results
        if cache_keys.nbytes + results.nbytes > _MEMO_BYTES:
            cache_keys, results = empty_cache
        # Dictionary encoding orders values by first appearance, so cached keys keep their indices.
        encoded, n_cached = pa.concat_arrays(
            [cache_keys, values]
        ).dictionary_encode(), len(cache_keys)
        cache_keys = encoded.dictionary
        results = pa.concat_arrays([results, compute(cache_keys[n_cached:])])
        return results.take(encoded.indices[n_cached:])

    return look_up


def _join_parts(
    parts: pa.Array, offsets: np.ndarray | pa.Array, separator: bytes = b""
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _to_valid_utf8(decoded: Column) -> Column:
    return make_valid_utf8(decoded.cast("string"))


def _chunk_offsets(texts: Texts) -> np.ndarray:
    """Return offsets that never split a word: text boundaries and spaces that follow non-whitespace."""
    data = np.frombuffer(texts.data, np.uint8)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (data[spaces - 1] > ord(" ")) & ~np.isin(
        data[spaces - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
