"""Tests for benchmark decontamination, checked against a brute-force comparison of all document-item pairs."""

import math
import re
from random import Random

import pytest

from martwright.llm.decontamination import flag_contaminated, required_hits
from martwright.llm.queries import benchmark_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    shingles,
)


def expected_contamination(rows, items):
    def to_shingles(text):
        return shingles(re.findall(r"[^\W_]+", (text or "").casefold()))

    item_shingles = [
        (item_id, to_shingles(text)) for item_id, text in items if to_shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = to_shingles(text)
        containments = {
            item_id: score
            for item_id, item in item_shingles
            if (score := len(item & doc_shingles) / len(item)) >= 0.75
        }
        yield doc_id, bool(containments), max(
            containments.values(), default=0.0
        ), tuple(sorted(containments))


def to_contamination_tuples(rows):
    return [
        (row.doc_id, row.contaminated, row.containment, tuple(row.item_ids))
        for row in rows
    ]


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_sample_contamination_matches_brute_force(spark, larger_sample_dir):
    items = read_sample_rows(larger_sample_dir, "benchmark", ("item_id", "text"))
    actual = to_contamination_tuples(
        benchmark_contamination(spark, larger_sample_dir).collect()
    )
    assert_same_rows(
        actual, expected_contamination(read_sample_rows(larger_sample_dir), items)
    )
    assert any(row[1] for row in actual)


def test_detects_exact_and_edited_items_in_documents_of_any_length(spark, either_size):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(13, 70)) for _ in range(60)]
    items = [*enumerate([*texts, texts[0], None, "", "?!"]), (1, texts[1])]
    rows = [
        (
            n,
            f"{generate_text(rng, 10 ** (n % 5) // 2)} {apply_random_edits(rng, texts[n % 60], n % 4)} {generate_text(rng, 20)}",
        )
        for n in range(120)
    ]
    rows += [
        (None, f"{texts[1].upper()}!! {texts[2].replace(' ', ', ')}"),
        rows[0],
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    result = flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, items)
    ).collect()
    assert_same_rows(
        to_contamination_tuples(result), expected_contamination(rows, items)
    )
    assert_columns_untouched(result)


def test_short_item_only_matches_whole_document(spark):
    rows = [(1, "Two words."), (2, "just two words among many others")]
    items = [(9, "two words")]
    flagged_df = flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated"), [(1, True), (2, False)]
    )


@pytest.mark.parametrize("shared", [8, 20, 45, 300])
def test_required_hits_is_highest_threshold_within_miss_rate(shared):
    def miss_probability(hits):
        return sum(
            math.comb(shared, n) * 0.7**n * 0.3 ** (shared - n) for n in range(hits)
        )

    hits = required_hits(shared, 0.7, 1e-4)
    assert miss_probability(hits) <= 1e-4 < miss_probability(hits + 1)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a text that is long enough for two shingles")]
    assert to_contamination_tuples(
        flag_contaminated(
            make_documents(spark, rows), make_benchmark(spark, [])
        ).collect()
    ) == [(1, False, 0, ())]
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, rows)
        ).collect()
        == []
    )
