"""Byte-level BPE encoding with backtracking (van Antwerpen and Neubeck, 2024), and decoding with an offset table.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding the pair's text
on its own yields the same two tokens. The encoder therefore takes the longest match from an Aho-Corasick automaton,
falls back to shorter tokens until one is compatible with the previous token, and backtracks if none is. Each position
is abandoned at most once, so the running time is linear in the length of the text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from typing import Any
from weakref import proxy

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.llm.arrays import (
    BoundedCache,
    lengths_to_offsets,
    slice_by_weight,
    text_chunks,
    utf8_texts,
)
from martwright.sources.files import HadoopFileSystem

# Splits text into the pre-tokens that byte-level tokenizers encode independently.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ASCII_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The tokenizers library treats them as punctuation.
_NEWER_THAN_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Vocabulary files store printable Latin-1 bytes as is and map the other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Limits on worker memory use, excluding the vocabulary. Decoding needs three 8-byte indices per output byte.
_TEXT_BYTES_PER_BATCH = 2**18
_IDS_PER_BATCH = 2**16
_REMEMBERED_PIECES = 150_000
_PAIR_SLOTS = 524_287

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

# ``tokens`` and ``special`` map tokens to ids; ``merges`` lists token pairs in merge order.
Vocabulary = dict[str, Any]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a byte-level BPE file in the ``tokenizers`` format. Other tokenizer types raise :class:`ValueError`.

    :param path: a URL on any file system Spark supports, or a local path.
    """
    url = path if ":/" in path else f"file://{os.path.abspath(path)}"
    spec = json.loads(HadoopFileSystem(spark, url).read_text(url))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    if len({left + right for left, right in merges}) < len(merges):
        raise ValueError(f"{path} makes a token by more than one merge")
    return {
        "tokens": model["vocab"],
        "merges": merges,
        "special": {token["content"]: token["id"] for token in added_tokens},
    }


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row of ``docs``, regardless of its id.

    Null and empty texts have no tokens. No special tokens are added, but any that appear literally in a text are
    encoded with their own ids.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return utf8_texts(docs).mapInArrow(
        lambda batches: _encode_batches(batches, broadcast_vocab), _ENCODED_SCHEMA
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null ids, unknown ids and null arrays decode to the empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    typed = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return typed.mapInArrow(
        lambda batches: _decode_batches(batches, broadcast_vocab), _DECODED_SCHEMA
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode like :func:`encode_texts` and :func:`decode_ids`, with one Python worker per task, not two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return utf8_texts(docs).mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, broadcast_vocab), broadcast_vocab
        ),
        _DECODED_SCHEMA,
    )


class Encoder:
    """Backtracking BPE encoder. Tokens are indexed by *rank*: single bytes first, then merged tokens in merge order."""

    def __init__(self, vocabulary: Vocabulary):
        token_texts = [chr(_BYTE_TO_UNICODE[byte]) for byte in range(256)] + [
            "".join(pair) for pair in vocabulary["merges"]
        ]
        ranks = {token_text: rank for rank, token_text in enumerate(token_texts)}
        self._halves = {
            ranks[left + right]: (ranks[left], ranks[right])
            for left, right in vocabulary["merges"]
        }
        self._merged = {pair: token for token, pair in self._halves.items()}
        self._ids = [
            vocabulary["tokens"][token_text].to_bytes(4, "little")
            for token_text in token_texts
        ]
        self._lengths = [len(token_text) for token_text in token_texts]

        # Drop unreachable tokens: an earlier merge crosses the boundary between their halves, so BPE never emits them.
        for token, pair in self._halves.items():
            if self._merges_across(*pair, before=token):
                del ranks[token_texts[token]]
        self._shorter = [
            next(
                (
                    ranks[token_text[:end]]
                    for end in range(len(token_text) - 1, 0, -1)
                    if token_text[:end] in ranks
                ),
                None,
            )
            for token_text in token_texts
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_text, token in ranks.items():
            self._automaton.add_word(token_text.translate(_UNICODE_TO_BYTE), token)
        self._automaton.make_automaton()

        self._verdicts = array("q", [0]) * _PAIR_SLOTS
        # Use a weak proxy: a reference cycle would let the encoder outlive its vocabulary in a reused worker.
        # Look up the method on each call, because every task that deserializes this class replaces its functions.
        encoder = proxy(self)
        self._pieces = BoundedCache(
            lambda pretoken: encoder._encode_piece(pretoken),
            _REMEMBERED_PIECES,
            _REMEMBERED_PIECES * 4 // 5,
        )
        newer_chars = re.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_THAN_UNICODE_16
        )
        self._find_newer = regex.compile(rf"[^\0-\u0557](?<=[{newer_chars}])").search
        self._piece = regex.compile(PRETOKENIZE_PATTERN)
        self._ascii_piece = re.compile(_ASCII_PRETOKENIZE_PATTERN, re.ASCII)
        self._older_piece = regex.compile(
            re.sub(
                r"\\p{.}",
                lambda match: f"[{match[0]}--[{newer_chars}]]",
                PRETOKENIZE_PATTERN,
            ),
            regex.V1,
        )
        self._special = {
            text: token_id.to_bytes(4, "little")
            for text, token_id in vocabulary["special"].items()
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_at_special = regex.compile(f"({special_pattern or '(?!)'})").split

    def encode(self, text: str) -> np.ndarray:
        parts = [
            (
                self._special[part]
                if i % 2
                else b"".join(map(self._pieces.__getitem__, self._split(part)))
            )
            for i, part in enumerate(self._split_at_special(text))
        ]
        return np.frombuffer(b"".join(parts), "<i4")

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self._ascii_piece.findall(text)
        return (self._older_piece if self._find_newer(text) else self._piece).findall(
            text
        )

    def _encode_piece(self, pretoken: str) -> bytes:
        byte_chars = pretoken.encode().decode("latin-1")
        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._verdicts
        size = len(byte_chars)
        longest_match: list[int | None] = [None] * (size + 1)
        for last_index, token in self._automaton.iter(byte_chars):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        dead_end = bytearray(size + 1)
        position, token = 0, longest_match[0]
        while position < size:
            if token is None:
                dead_end[position] = True
                position -= lengths[tokens[-1]]
                token = longest_prefix[tokens.pop()]
                continue
            end = position + lengths[token]
            is_valid = not dead_end[end]
            if is_valid and tokens:
                # Direct-mapped cache: each slot stores its most recent pair key, negated if the pair is incompatible.
                pair_key = tokens[-1] << 31 | token + 1
                cache_entry = pair_cache[pair_key % _PAIR_SLOTS]
                if cache_entry != pair_key and cache_entry != -pair_key:
                    cache_entry = (
                        -pair_key
                        if self._merges_across(tokens[-1], token, len(lengths))
                        else pair_key
                    )
                    pair_cache[pair_key % _PAIR_SLOTS] = cache_entry
                is_valid = cache_entry == pair_key
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = longest_prefix[token]
        return b"".join([self._ids[token] for token in tokens])

    def _merges_across(self, left: int, right: int, before: int) -> bool:
        """Return whether a merge with rank less than ``before`` crosses the boundary of two tokens as they are built.

        Undoes the tokens' merges in descending rank order. Among merges of equal rank, BPE applies the leftmost first.
        """
        while self._merged.get((left, right), before) >= before:
            if left < 256 and right < 256:
                return False
            if left > right:
                before, left = left, self._halves[left][1]
            else:
                before, right = right + 1, self._halves[right][0]
        return True


class Decoder:
    """Decoder backed by a contiguous buffer of token bytes and an offset table indexed by token id."""

    def __init__(self, vocabulary: Vocabulary):
        bytes_by_id = {
            token_id: text.encode() for text, token_id in vocabulary["special"].items()
        }
        for token_text, token_id in vocabulary["tokens"].items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token_text.translate(_UNICODE_TO_BYTE).encode(
                    "latin-1"
                )
        self._unknown = max(bytes_by_id) + 1
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = lengths_to_offsets([len(token) for token in tokens])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode a flattened batch of id sequences, where ``counts`` holds the length of each sequence."""
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        output_offsets = lengths_to_offsets(lengths)
        output_bytes = self._bytes[
            np.repeat(starts - output_offsets[:-1], lengths)
            + np.arange(output_offsets[-1])
        ].tobytes()
        text_offsets = output_offsets[lengths_to_offsets(counts)].tolist()
        return [
            output_bytes[start:end].decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in text_chunks(batches, size=_TEXT_BYTES_PER_BATCH):
        encoder = _get_cached_coder(vocabulary.value, Encoder)
        encoded = [encoder.encode(text.decode(errors="replace")) for text in texts]
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets([len(token_ids) for token_ids in encoded]),
            np.concatenate(encoded),
        )
        yield pa.record_batch({"doc_id": doc_ids, "ids": ids})


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoder = _get_cached_coder(vocabulary.value, Decoder)
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(lengths, _IDS_PER_BATCH):
            texts = decoder.decode(
                batch["ids"][row_slice].flatten().fill_null(-1).to_numpy(),
                lengths[row_slice],
            )
            yield batch[row_slice].append_column("text", pa.array(texts, pa.string()))


def _get_cached_coder[Coder](vocabulary: Vocabulary, coder_cls: type[Coder]) -> Coder:
    """Get or create a coder, cached in the broadcast vocabulary because workers retain that value between tasks."""
    if coder_cls.__name__ not in vocabulary:
        vocabulary[coder_cls.__name__] = coder_cls(vocabulary)
    return vocabulary[coder_cls.__name__]
