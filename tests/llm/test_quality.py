"""Tests for the quality rules against a pure-Python reference and hand-computed cases."""

from collections import Counter
from random import Random

from martwright.llm.quality import QualityThresholds, apply_quality_rules
from martwright.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents,
    generate_text,
    read_sample_rows,
    words,
)

MEASURE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_measures(doc_id, text):
    tokens, text = words(text, lower=False), text or ""
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in text.split("\n") if words(line)]
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sample_metrics_match_python_reference(spark, sample_dir):
    verdicts = (
        quality_verdicts(spark, sample_dir).select(*MEASURE_COLUMNS, "kept").collect()
    )
    assert_same_rows(
        [row[:-1] for row in verdicts],
        [expected_measures(*row) for row in read_sample_rows(sample_dir)],
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_computes_metrics_for_edge_case_and_duplicate_rows(spark):
    rng = Random(1)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n"], k=rng.randint(1, 80)))
        for _ in range(100)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *noisy_texts, generate_text(rng, 60_000) * 2]),
        (3, "one"),
        (None, "no id"),
    ]
    result = apply_quality_rules(make_documents(spark, rows))
    assert_same_rows(
        result.select(MEASURE_COLUMNS), [expected_measures(*row) for row in rows]
    )


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, either_size
):
    rng = Random(2)
    bodies = [generate_text(rng, 30) for _ in range(12)]
    menu = "Home | About us | Contact | Terms of use | Privacy | Jobs | Page {}"
    rows = [(n, f"{menu.format(n)}\n{bodies[n]}\n***", None) for n in range(7)]
    rows += [
        (7, f"{menu.upper()}\nthin", None),
        (8, f"{menu}\n{bodies[8]}", "elsewhere"),
        rows[0],
    ]
    rows += [(10 + n, bodies[9], None) for n in range(20)]
    result = apply_quality_rules(make_documents(spark, rows)).collect()

    expected = [(n, f"{bodies[n]}\n***", 1, True) for n in [0, *range(7)]]
    expected += [
        (7, "thin", 1, False),
        (8, rows[8][1], 0, True),
        *((10 + n, bodies[9], 0, True) for n in range(20)),
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_boilerplate_lines, row.kept) for row in result],
        expected,
    )
    assert_columns_untouched(result)


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    rng = Random(3)
    hosts = {"small": (4, 3), "medium": (8, 3), "large": (40, 6)}
    rows = [
        (n, generate_text(rng, 20) + "\nfooter" * (n < n_with_footer), host)
        for host, (n_docs, n_with_footer) in hosts.items()
        for n in range(n_docs)
    ]
    result = apply_quality_rules(
        make_documents(spark, rows), limits=QualityThresholds(2, 0.5, 5)
    )
    assert_same_rows(
        result.groupBy("source").sum("n_boilerplate_lines"),
        [("small", 3), ("medium", 0), ("large", 6)],
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
