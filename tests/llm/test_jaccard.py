"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from martwright.llm.jaccard import drop_near_copies, jaccard_components, jaccard_links
from martwright.llm.queries import near_copy_groups
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    shingles,
    words,
)


def links(rows, threshold=0.75, width=5):
    shingle_sets = [(doc_id, shingles(words(text), width)) for doc_id, text in rows]
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (overlap := len(left_set & right_set)) and overlap >= Fraction(
            str(threshold)
        ) * len(left_set | right_set):
            yield left_id, right_id, overlap / len(left_set | right_set)


def expected_components(rows):
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in links(rows):
        min_label, max_label = sorted([labels[left_id], labels[right_id]])
        if min_label != max_label:
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles(words(text))), labels[doc_id]) for doc_id, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate distinct texts near the threshold and size band boundaries: independent edits, chained edits and prefixes."""
    rng, texts = Random(seed), []
    for length in (6, 12, 20, 35, 68, 131, 260):
        base = edited = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(1, length // 25 + 1))
            for _ in range(25)
        ]
        texts += [
            edited := apply_random_edits(rng, edited, length // 45 + 1)
            for _ in range(12)
        ]
        texts += [
            " ".join(base.split()[: rng.randint(length // 2, length)]) for _ in range(8)
        ]
    return rng.sample(sorted(set(texts)), len(set(texts)))


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.5, 3), (0.9, 1)])
def test_finds_all_similar_pairs(spark, threshold, width):
    rows = list(enumerate(generate_near_duplicates(width)))
    assert_same_rows(
        jaccard_links(make_documents(spark, rows), threshold, width).pairs,
        links(rows, threshold, width),
    )


@pytest.mark.parametrize("leaders", [0, 3])
def test_components_are_exact_with_duplicates_and_edge_cases(
    spark, monkeypatch, leaders
):
    monkeypatch.setattr("martwright.llm.jaccard._LEADERS", leaders)
    monkeypatch.setattr("martwright.llm.jaccard._SHINGLES_PER_BUNDLE", 300)
    rng = Random(7)
    texts = generate_near_duplicates(7)
    long_text = generate_text(rng, 30_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:20],
        *[texts[0]] * 100,
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    rows = list(enumerate(texts, -5))
    result = jaccard_components(
        make_documents(spark, [*rows, *rows[:30], (None, texts[0])])
    )
    assert_same_rows(result.drop("n_rows"), expected_components(rows))


def test_sample_components_match_brute_force(spark, sample_dir):
    assert_same_rows(
        near_copy_groups(spark, sample_dir),
        expected_components(read_sample_rows(sample_dir)),
    )


def test_keeps_one_row_per_near_duplicate_group(spark, either_size):
    pair_at_threshold = [(4, "a b c d e f g"), (3, "A B C D E F G H")]
    rows = [
        *pair_at_threshold,
        pair_at_threshold[1],
        (5, None),
        (6, None),
        (7, "this"),
        (7, "that"),
        (None, "no id"),
    ]
    deduplicated = drop_near_copies(make_documents(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id,) for row in deduplicated], [(3,), (5,), (6,), (7,), (None,)]
    )
    assert_columns_untouched(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []
