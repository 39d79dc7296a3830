"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import os
import subprocess
import sys
import unicodedata
import weakref
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings, strategies
from pyspark import cloudpickle
from tokenizers import Tokenizer

from martwright.llm.bpe import (
    Encoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_vocabulary,
)
from martwright.llm.queries import (
    TOKENIZER_FILE,
    load_default_vocabulary,
    token_round_trip,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, read_sample_rows

EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|endoftext 's 'LL = - 0 a the".split(),
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    chr(0x180E),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def test_sample_checksums_match_reference(spark, sample_dir, library):
    def make_expected_row(doc_id, text):
        ids = library.encode(text).ids
        return (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    assert_same_rows(
        token_round_trip(spark, sample_dir),
        [make_expected_row(*row) for row in read_sample_rows(sample_dir)],
    )


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b<|endoftext|>"]),
        (3, "one"),
        (None, "no id"),
    ]
    result = decode_ids(
        encode_texts(make_documents(spark, rows), vocabulary), vocabulary
    ).collect()
    expected = [
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, tuple(row.ids), row.text) for row in result], expected
    )
    assert (
        decode_ids(
            encode_texts(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    strategies.lists(
        strategies.sampled_from(EDGE_CASE_FRAGMENTS)
        | strategies.text("abst é€", max_size=9),
        max_size=40,
    )
)
def test_edge_case_encoding_matches_reference(encoder, library, fragments):
    assert (
        encoder.encode("".join(fragments)).tolist()
        == library.encode("".join(fragments)).ids
    )


def test_unicode_encoding_matches_reference(encoder, library):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Co", "Lo")
    ]
    text = "".join(f"{character}'s {character}" for character in characters)
    assert encoder.encode(text).tolist() == library.encode(text).ids


@pytest.mark.parametrize("letters", ["a", "-", "ab", "=-", "etaoinshr"])
def test_long_piece_encoding_matches_reference(encoder, library, letters):
    text = "".join(Random(1).choices(letters, k=30_001))
    assert encoder.encode(text).tolist() == library.encode(text).ids


def test_decode_tolerates_null_invalid_and_truncated_ids(spark, vocabulary, library):
    truncated_ids = library.encode("a 🎁").ids[:-1]
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999, 65]), (3, truncated_ids)],
        "doc_id long, ids array<int>",
    )
    assert_same_rows(
        decode_ids(ids_df, vocabulary).drop("ids"),
        [(1, ""), (2, "ab"), (3, library.decode(truncated_ids))],
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_encoder_memory_is_bounded_with_many_distinct_words(vocabulary, library):
    # These words are synthetic.
    rng, encoder = Random(3), Encoder(vocabulary)
    text = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200_000)
    )
    blocks_before = sys.getallocatedblocks()
    ids = encoder.encode(text)
    assert sys.getallocatedblocks() - blocks_before < 310_000
    assert ids.tolist() == library.encode(text).ids


def test_unreferenced_encoder_is_freed_immediately(vocabulary):
    encoder_ref = weakref.ref(Encoder(vocabulary))
    assert encoder_ref() is None


def test_encoder_works_after_its_class_is_unpickled_again(vocabulary, library):
    worker_script = """
import pickle, sys
task, vocabulary = pickle.load(sys.stdin.buffer)
encoder = pickle.loads(task)(vocabulary)
pickle.loads(task)
print(encoder.encode("a blue jug").tolist())
"""
    payload = cloudpickle.dumps((cloudpickle.dumps(Encoder), vocabulary))
    output = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=payload,
        stdout=subprocess.PIPE,
        check=True,
    ).stdout
    assert output.decode().strip() == str(library.encode("a blue jug").ids)


def test_no_task_fails_on_reused_workers(spark, vocabulary, library):
    sc = spark.sparkContext
    num_tasks = 6 * sc.defaultParallelism
    docs = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "'page ' || id AS text"
    )
    sc.setLocalProperty("spark.jobGroup.id", "reused workers")
    try:
        result = encode_and_decode(docs, vocabulary).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert result == [
        (doc_id, library.encode(f"page {doc_id}").ids, f"page {doc_id}")
        for doc_id in range(num_tasks)
    ]
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("reused workers")
    assert {
        tracker.getStageInfo(stage_id).numFailedTasks
        for stage_id in tracker.getJobInfo(job_id).stageIds
    } == {0}


def test_full_piece_cache_retains_frequent_words(vocabulary, monkeypatch):
    monkeypatch.setattr("martwright.llm.bpe._REMEMBERED_PIECES", 30)
    encoded_pieces = []
    original_encode_piece = Encoder._encode_piece

    def spy_encode_piece(encoder, piece):
        encoded_pieces.append(piece)
        return original_encode_piece(encoder, piece)

    monkeypatch.setattr(Encoder, "_encode_piece", spy_encode_piece)
    Encoder(vocabulary).encode("".join(f" the {number}" for number in range(200)))
    assert encoded_pieces.count(" the") == 1


def test_ascii_encoding_matches_reference(encoder, library):
    text = "".join(
        f"{chr(first)}{chr(second)} {chr(second)}"
        for first in range(128)
        for second in range(128)
    )
    assert encoder.encode(text).tolist() == library.encode(text).ids
