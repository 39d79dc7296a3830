"""Tests that the shuffle produces exact shard sizes, preserves every row and is uniformly random."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from martwright.llm.queries import shard_assignment
from martwright.llm.sharding import (
    sample_hypergeometric,
    assign_target_shards,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents,
    read_sample_rows,
)


def assert_balanced_and_contiguous(rows, n_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(i, n_shards) for i in range(len(rows))
    ]


def test_assigns_each_sample_document_exactly_once(spark, sample_dir):
    result = shard_assignment(spark, sample_dir).collect()
    texts = [(doc_id, text.encode()) for doc_id, text in read_sample_rows(sample_dir)]
    expected = [(doc_id, len(text) + 8, crc32(text), "rows") for doc_id, text in texts]
    assert_same_rows([row[:4] for row in result], expected)
    assert_balanced_and_contiguous(result, 24)


@pytest.mark.parametrize(("copies", "shards"), [(0, 3), (1, 50), (70, 1), (70, 3)])
def test_shuffle_preserves_edge_case_and_duplicate_rows(spark, copies, shards):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None)] * copies
    result = shuffle_into_shards(make_documents(spark, rows), shards).collect()
    assert_same_rows([row[:2] for row in result], rows)
    assert_balanced_and_contiguous(result, shards)
    assert_columns_untouched(result)


def test_written_shards_are_deterministic_per_seed_and_uncorrelated_with_input_order(
    spark, output_dir
):
    df = spark.range(6000, numPartitions=5)
    write_shards(df, output_dir, 4, seed=1)
    written = spark.read.parquet(output_dir).select("id", "shard", "slot").collect()
    assert_same_rows(written, shuffle_into_shards(df, 4, seed=1))
    assert len(set(written) & set(shuffle_into_shards(df, 4, seed=2).collect())) < 10

    ids = np.array([row.id for row in sorted(written, key=lambda row: row[1:])])
    assert abs(np.corrcoef(ids, np.arange(6000))[0, 1]) < 0.05
    assert (np.diff(ids) > 0).mean() == pytest.approx(0.5, abs=0.02)


def test_shard_assignments_are_uniformly_distributed():
    source_sizes = np.array([2, 0, 1, 2])
    target_sizes = np.array([2, 1, 2])
    assignment_counts = Counter(
        tuple(
            np.concatenate(
                [
                    assign_target_shards(source_sizes, target_sizes, source, seed)
                    for source in range(4)
                ]
            )
        )
        for seed in range(1500)
    )
    assert len(assignment_counts) == math.factorial(5) // 4
    # 58.3 is the chi-square critical value at a significance level of 0.001.
    assert sum((count - 50) ** 2 / 50 for count in assignment_counts.values()) < 58.3


def test_transfer_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = np.array([10**12 // 2, 0, 10**12 // 2 - 7, 7])
    target_sizes = np.full(100, 10**10)
    matrix = np.array(
        [
            sample_transfer_counts(source_sizes, target_sizes, source, seed=0)
            for source in range(4)
        ]
    )
    assert (
        (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
        and matrix.min() >= 0
    )
    assert sample_hypergeometric(
        target_sizes, 10**12 // 2, np.random.default_rng(0)
    ).std() == pytest.approx(50_000, rel=0.25)
