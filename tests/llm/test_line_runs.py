"""Tests for the suffix array and line deduplication against brute-force reference implementations."""

from os.path import commonprefix
from random import Random

from martwright.llm.line_runs import delete_repeated_runs
from martwright.llm.queries import deduplicated_lines
from martwright.llm.suffix_array import build_suffix_array
from martwright.sources.scratch import ScratchSpace
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents,
    generate_text,
    read_sample_rows,
)


def reference_deduplicate(rows, min_chars=100):
    """Remove repeated line runs by matching each suffix against a trie of all earlier suffixes."""
    trie = {}
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            node, match_end = trie, start
            for line in lines[start:]:
                match_end += line.strip() in node
                node = node.setdefault(line.strip(), {})
            if (
                sum(len(line.strip()) + 1 for line in lines[start:match_end])
                >= min_chars
            ):
                deleted.update(range(start, match_end))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        ), len(deleted)


def test_suffix_order_and_lcp_match_brute_force(spark):
    rng = Random(1)
    sequences = ["".join(rng.choices("ab", k=length)) for length in (1, 2, 9, 40)] + [
        "ab" * 15,
        "ab" * 15,
        "a" * 33,
    ]
    rows = [
        (seq_id, *entry)
        for seq_id, sequence in enumerate(sequences)
        for entry in enumerate(sequence)
    ]
    symbols_df = spark.createDataFrame(rows, "number int, position int, symbol string")
    ranked_df, suffix_array_df = build_suffix_array(
        symbols_df, ["number"], ScratchSpace(spark)
    )

    suffixes = sorted(
        {"", *(sequences[seq_id][position:] for seq_id, position, _ in rows)}
    )
    ranks = [
        (seq_id, position, suffixes.index(sequences[seq_id][position:]))
        for seq_id, position, _ in rows
    ]
    expected = [
        (*row, len(commonprefix(suffixes[row[2] - 1 : row[2] + 1]))) for row in ranks
    ]
    assert_same_rows(
        ranked_df.join(suffix_array_df, "rank").select(
            "number", "position", "place", "lcp"
        ),
        expected,
    )


def test_deduplication_of_overlapping_and_nested_runs_matches_brute_force(spark):
    rng = Random(2)
    lines = ["a", "bb", "c" * 7, "d" * 12, "e" * 29, " bb "]
    texts = [
        rng.choices([*lines, f"only {n}"], [9, 6, 3, 2, 1, 1, 1], k=rng.randint(1, 40))
        for n in range(80)
    ]
    rows = list(enumerate(map("\n".join, [*texts, texts[0], ["a"] * 60])))
    result = delete_repeated_runs(make_documents(spark, rows), min_chars=30)
    assert_same_rows(
        result.select("doc_id", "text", "n_deleted_lines"),
        reference_deduplicate(rows, 30),
    )


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir)
    assert_same_rows(
        result.select("doc_id", "text", "n_deleted_lines"),
        reference_deduplicate(read_sample_rows(sample_dir)),
    )


def test_reports_deleted_runs_and_preserves_edge_case_rows(spark):
    rng = Random(3)
    run = f"{generate_text(rng, 10)}\n\n{generate_text(rng, 10)}\nend"
    later_doc = (20, f"own\n{run}\nown end\n  {run}\n")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{run}\nfirst"),
        (None, f"{run}\nfirst"),
        later_doc,
        later_doc,
        (21, run),
    ]
    result = delete_repeated_runs(make_documents(spark, rows)).collect()

    expected = [(*row, (), ()) for row in rows[:-3]]
    expected += [(20, "own\nown end", ((1, 3), (5, 3)), ())] * 2 + [
        (21, "", ((0, 3),), ())
    ]
    actual = [
        (
            row.doc_id,
            row.text,
            tuple(map(tuple, row.deleted_runs)),
            tuple(row.copied_from),
        )
        for row in result
    ]
    assert_same_rows(actual, expected)
    assert_columns_untouched(result)


def test_copied_from_references_first_document_containing_run(spark, either_size):
    rows = [(doc_id, f"{doc_id}\n{'shared ' * 20}") for doc_id in (7, -3, 5)]
    result = delete_repeated_runs(make_documents(spark, rows)).collect()
    assert {row.text[:2].strip(): row.copied_from for row in result} == {
        "-3": [],
        "5": [-3],
        "7": [-3],
    }


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(make_documents(spark, [])).collect() == []
