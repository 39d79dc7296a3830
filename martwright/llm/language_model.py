"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Every n-gram in the training texts is counted exactly. Its count is quantised to a logarithmic *level*, and the n-gram
is inserted into the filter once for each level up to that one. Scoring probes successive levels until an entry is
missing. A false positive can only inflate a count, and each n-gram's count is capped by those of its sub-sequences.

The filter is range-partitioned into blocks by n-gram hash and grows with the corpus. It is broadcast if its measured
size allows. Otherwise the probes are shuffled to the blocks, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martwright.llm.arrays import (
    compress_batch,
    decompress_batch,
    equal_runs,
    lengths_to_offsets,
    mix64,
    sorted_distinct,
    text_chunks,
    unpack_arrays,
    utf8_texts,
    word_hashes,
)
from martwright.llm.sizing import may_broadcast, group_one_per_partition, workspace
from martwright.operators.joins import union_all
from martwright.sources.scratch import ScratchSpace

# Bytes of training text per block. Each block is built by one task.
_BLOCK_BYTES = 8 * 2**20
_MIN_BLOCKS = 8
_END_TOKEN_HASH = np.array([0x5851F42D4C957F2D], np.uint64)
# Exact unigram counts take one byte each. The few counts at or above this value are stored separately.
_LARGE_COUNT = 255
_BLOCK_SCHEMA = "block long, tokens long, bits binary, words binary, word_counts binary, large_counts binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

Block = dict[str, Any]
# The level of each probed key, and the exact counts of the unigrams among them.
ProbeResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters.

    A word's probability is ``(count(history, word) + weight * p) / (count(history) + weight)``, where ``p`` is its
    lower-order probability and ``weight = prior + backoff * count(history)``. Unigrams use additive smoothing with a
    pseudocount of 0.5.

    :param order: the maximum n-gram length. Each additional order adds about one entry per training token.
    :param growth: the ratio between the counts of adjacent levels.
    :param entry_bits: the filter's bits per entry. With ``hashes`` it sets the false positive rate (default about 1%).
    """

    order: int = 2
    growth: float = 1.5
    entry_bits: int = 10
    hashes: int = 5
    prior: float = 100.0
    backoff: float = 1.0

    def level_floors(self) -> np.ndarray:
        """Return the minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(self.growth ** np.arange(np.log(2.0**63) / np.log(self.growth)))
        )


@dataclass(frozen=True)
class TrainingStats:
    """Token, distinct token and text counts of the training corpus, and the model's size in blocks and bytes."""

    tokens: int
    vocabulary: int
    texts: int
    blocks: int
    bytes: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``blocks`` holds the filter's ``bits``, plus exact unigram counts used only for the baseline."""

    design: ModelConfig
    totals: TrainingStats
    blocks: DataFrame


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train a model on every row of ``docs``, including duplicates.

    Tokens are the words of a text, with A-Z lowercased, followed by an end token. Null texts are treated as empty.
    A model trained on no texts gives every token probability 1, because the unknown word is its only outcome.
    """
    texts = utf8_texts(docs)
    n_texts, n_bytes = texts.agg(count("*"), F.sum(F.length("text"))).first()
    n_blocks = max(
        (n_bytes or 0) * max(config.order - 1, 1) // _BLOCK_BYTES, _MIN_BLOCKS
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in text_chunks(batches):
            keys, counts = np.unique(
                _ngram_keys(chunk, config.order)[0], return_counts=True
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block_id,
                        "keys": keys[key_slice].tobytes(),
                        "counts": counts[key_slice].tobytes(),
                    }
                    for block_id, key_slice in _split_by_block(keys, n_blocks)
                ]
            )

    partial_counts = texts.mapInArrow(
        count_ngrams, "block long, keys binary, counts binary"
    )
    blocks = group_one_per_partition(partial_counts, "block", n_blocks).applyInArrow(
        lambda counts: _build_block(counts, config), _BLOCK_SCHEMA
    )
    with workspace(docs.sparkSession):
        blocks, metrics = ScratchSpace(docs.sparkSession).keep_and_measure(
            blocks,
            tokens=F.sum("tokens"),
            vocabulary=F.sum(F.length("word_counts")),
            bytes=F.sum(
                F.length("bits")
                + F.length("words")
                + F.length("word_counts")
                + F.length("large_counts")
            ),
        )
    stats = TrainingStats(
        texts=n_texts,
        blocks=n_blocks,
        **{name: total or 0 for name, total in metrics.items()},
    )
    return LanguageModel(config, stats, blocks)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score`` (log10 probability) for every row of ``docs``, regardless of id.

    ``base_score`` is a baseline computed from exact unigram counts with a pseudocount of 0.5, and ``n_known`` is the
    number of in-vocabulary tokens. A null or empty text consists of just the end token.
    """
    if not may_broadcast(docs, model.totals.bytes):
        return _score_partitioned(utf8_texts(docs), model)
    config, stats = model.design, model.totals
    broadcast_blocks = docs.sparkSession.sparkContext.broadcast(
        {
            row.block: row.asDict()
            for row in model.blocks.toLocalIterator(prefetchPartitions=True)
        }
    )

    def probe(keys: np.ndarray) -> ProbeResult:
        results = [
            _probe_block(broadcast_blocks.value.get(block_id), keys[key_slice], config)
            for block_id, key_slice in _split_by_block(keys, stats.blocks)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in text_chunks(batches, size=2**21):
            yield _scored(doc_ids, chunk, probe, config, stats)

    return utf8_texts(docs).mapInArrow(score_batches, _SCORE_SCHEMA)


def _score_partitioned(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score ``texts`` by shuffling probe requests to the model's blocks.

    Each chunk of texts requests each distinct n-gram once. A task holds one block and streams the requests for it.
    """
    config, stats = model.design, model.totals

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in text_chunks(batches):
            rows = compress_batch(pa.record_batch({"doc_id": doc_ids, "text": chunk}))
            yield pa.record_batch({"chunk": [uuid4().hex], "rows": [rows]})

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, rows in (
            chunk for batch in batches for chunk in zip(*batch.columns)
        ):
            keys, _ = _ngram_keys(
                decompress_batch(rows)["text"].to_pylist(), config.order
            )
            keys = sorted_distinct(keys.ravel())
            block_ids, key_slices = zip(*_split_by_block(keys, stats.blocks))
            request_keys = [keys[key_slice].tobytes() for key_slice in key_slices]
            yield pa.record_batch(
                {
                    "asker": [chunk_id.as_py()] * len(block_ids),
                    "block": block_ids,
                    "keys": request_keys,
                }
            )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["asker"] is None:
                    block = row
                else:
                    levels, counts = _probe_block(
                        block, np.frombuffer(row["keys"], np.uint64), config
                    )
                    responses.append(
                        (row["asker"], row["block"], levels.tobytes(), counts.tobytes())
                    )
            if responses:
                yield pa.record_batch(
                    list(zip(*responses)), names=["asker", "block", "levels", "counts"]
                )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        rows = decompress_batch(chunk["rows"][0])
        responses = responses.sort_by("block")
        probe_result = unpack_arrays(responses["levels"], np.uint8), unpack_arrays(
            responses["counts"], np.int64
        )
        return pa.table(
            _scored(
                rows["doc_id"],
                rows["text"].to_pylist(),
                lambda _: probe_result,
                config,
                stats,
            )
        )

    scratch = ScratchSpace(texts.sparkSession)
    with workspace(texts.sparkSession):
        # Materialize the chunks so that probing and scoring see the same ones, even if a stage is recomputed.
        chunks = scratch.keep(
            texts.mapInArrow(build_chunks, "chunk string, rows binary")
        )
        blocks_and_requests = union_all(
            [
                model.blocks,
                chunks.mapInArrow(
                    build_requests, "asker string, block long, keys binary"
                ),
            ]
        )
        blocks_and_requests = blocks_and_requests.repartitionById(
            stats.blocks, col("block").cast("int")
        ).sortWithinPartitions("asker")
        responses = scratch.keep(
            blocks_and_requests.mapInArrow(
                process_requests,
                "asker string, block long, levels binary, counts binary",
            )
        )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_chunk, _SCORE_SCHEMA)
    )


def _ngram_keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, for each n-gram length, and the token offsets of the texts.

    Unigram keys are odd, and all other keys are even.
    """
    words = [word_hashes(text) for text in texts]
    offsets = lengths_to_offsets([len(hashes) + 1 for hashes in words])
    keys = np.empty((order, offsets[-1]), np.uint64)
    keys[0] = (
        np.concatenate([part for hashes in words for part in (hashes, _END_TOKEN_HASH)])
        | 1
    )
    for length in range(1, order):
        keys[length] = (
            mix64(mix64(_lag_by_token(keys[length - 1], offsets, length)) + keys[0])
            << 1
        )
    return keys, offsets


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & 1) == 1


def _lag_by_token(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _split_by_block(sorted_keys: np.ndarray, n_blocks: int) -> list[tuple[int, slice]]:
    block_ids = _scale_hashes(sorted_keys, n_blocks)
    return [
        (int(block_ids[key_slice.start]), key_slice)
        for key_slice in equal_runs(block_ids)
    ]


def _scale_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Scale ``hashes`` down to ``range(size)``, preserving their order."""
    return (((hashes >> 32) * np.uint64(size)) >> 32).view(np.int64)


def _entry_bits(
    keys: np.ndarray, level: int, n_bits: int, config: ModelConfig
) -> Iterator[np.ndarray]:
    """Yield the bit positions of the keys' entries at ``level``, one array per hash function."""
    hashes = mix64(keys + np.uint64(2 * level))
    stride = hashes << 32
    for _ in range(config.hashes):
        yield _scale_hashes(hashes, n_bits)
        hashes += stride


def _build_block(partial_counts: pa.Table, config: ModelConfig) -> pa.Table:
    keys, inverse = np.unique(
        unpack_arrays(partial_counts["keys"], np.uint64), return_inverse=True
    )
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, inverse, unpack_arrays(partial_counts["counts"], np.int64))
    levels = np.searchsorted(config.level_floors(), counts, side="right")
    bits = np.zeros((levels.sum() * config.entry_bits // 64 + 2) * 64, bool)
    active_keys = keys
    for level in range(1, levels.max() + 1):
        active_keys = active_keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _entry_bits(active_keys, level, len(bits), config):
            bits[positions] = True
    is_unigram = _is_unigram(keys)
    block = {
        "block": partial_counts["block"][0].as_py(),
        "tokens": int(counts[is_unigram].sum()),
        "bits": np.packbits(bits, bitorder="little").tobytes(),
        "words": keys[is_unigram].tobytes(),
        "word_counts": np.minimum(counts[is_unigram], _LARGE_COUNT)
        .astype(np.uint8)
        .tobytes(),
        "large_counts": counts[is_unigram & (counts >= _LARGE_COUNT)].tobytes(),
    }
    return pa.Table.from_pylist([block])


def _probe_block(
    block: Block | None, keys: np.ndarray, config: ModelConfig
) -> ProbeResult:
    """Probe each level in turn for the keys found at the previous level. A missing block is treated as empty."""
    levels = np.zeros(len(keys), np.uint8)
    query_unigrams = keys[_is_unigram(keys)]
    if block is None:
        return levels, np.zeros(len(query_unigrams), np.int64)
    bits = np.frombuffer(block["bits"], np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, len(config.level_floors())):
        is_member = np.ones(len(active_indices), np.uint8)
        for positions in _entry_bits(
            keys[active_indices], level, 8 * len(bits), config
        ):
            is_member &= bits[positions >> 3] >> (positions.astype(np.uint8) & 7)
        active_indices = active_indices[is_member.view(bool)]
        if not len(active_indices):
            break
        levels[active_indices] = level

    unigrams = np.frombuffer(block["words"], np.uint64)
    if not len(unigrams):
        return levels, np.zeros(len(query_unigrams), np.int64)
    counts = np.frombuffer(block["word_counts"], np.uint8).astype(np.int64)
    counts[counts == _LARGE_COUNT] = np.frombuffer(block["large_counts"], np.int64)
    indices = np.searchsorted(unigrams, query_unigrams) % len(unigrams)
    return levels, counts[indices] * (unigrams[indices] == query_unigrams)


def _scored(
    doc_ids: pa.Array,
    texts: list[bytes],
    probe: Callable[[np.ndarray], ProbeResult],
    config: ModelConfig,
    stats: TrainingStats,
) -> pa.RecordBatch:
    keys, offsets = _ngram_keys(texts, config.order)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    inverse = inverse.reshape(keys.shape)
    exact_counts = np.zeros(len(distinct_keys))
    floors = config.level_floors()
    levels, exact_counts[_is_unigram(distinct_keys)] = probe(distinct_keys)
    # Estimate each count as the midpoint of its level's range.
    estimated_counts = np.concatenate([[0], (floors[:-1] + floors[1:] - 1) / 2])[levels]
    smoothed_total = stats.tokens + 0.5 * (stats.vocabulary + 1)

    counts = np.minimum(estimated_counts[inverse[0]], stats.tokens)
    probability = (counts + 0.5) / smoothed_total
    for ngram_indices in inverse[1:]:
        history_counts = _lag_by_token(counts, offsets, stats.texts)
        counts = np.minimum(
            estimated_counts[ngram_indices], np.minimum(history_counts, counts)
        )
        weight = config.prior + config.backoff * history_counts
        probability = (counts + weight * probability) / (history_counts + weight)

    unigram_counts = exact_counts[inverse[0]]
    starts = offsets[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + 0.5) / smoothed_total), starts
            ),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )
