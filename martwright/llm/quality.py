"""Quality rules: remove boilerplate lines repeated across a host's documents and reject low-content documents.

Lines are counted by hash, and partial aggregation reduces skewed hosts and lines before the shuffle.
Implemented entirely with DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.columns import (
    SHINGLE_WORDS,
    WORD,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
    sliding_windows,
    drop_lines,
    words_of,
)
from martwright.llm.sizing import broadcast_if_small, workspace
from martwright.operators.joins import lookup
from martwright.sources.scratch import ScratchSpace

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    :param line_documents: a line in at most this many of a host's documents is never boilerplate.
    :param line_share: above that count, a line in more than this fraction of the host's documents is boilerplate.
    :param line_documents_at_most: upper bound on the document count that ``line_share`` allows.
    :param remaining_share: a document that loses lines is depleted if less than this fraction of its characters remains.
    :param remaining_chars: a document that loses lines is also depleted if fewer than this many characters remain.
    :param words: minimum word count. Shorter documents fail regardless of boilerplate.
    :param repeat_percent: maximum percentage of words in repeated 5-grams. Documents above it also fail.
    """

    line_documents: int = 5
    line_share: float = 0.01
    line_documents_at_most: int = 1000
    remaining_share: float = 0.25
    remaining_chars: int = 25
    words: int = 10
    repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row of ``docs`` with boilerplate lines removed from ``text`` and quality flags added.

    Adds or overwrites these columns: the :func:`text_metrics` counts for the original text, ``base_failed``
    (too short or too repetitive), ``n_boilerplate_lines``, ``depleted`` and ``kept`` (neither failed nor depleted).

    Lines are compared by their lowercased letters only, and lines without letters are always kept. Documents with
    identical text count once, so duplicate rows and copies get the same result and do not make each other boilerplate.
    Null hosts are grouped as one host, and a null id is treated like any other. A null text stays null, has no words
    and fails.
    """
    spark = docs.sparkSession
    key_col, boilerplate_col, metrics_col = (
        unique_column_name(docs, name) for name in ("key", "found", "measures")
    )
    page_key = document_key().withField("host", xxhash64(host_col))
    with workspace(spark) as scratch:
        boilerplate = _find_boilerplate(
            scratch.keep(_hash_lines(docs, page_key)), limits
        )
        boilerplate = broadcast_if_small(
            boilerplate, ScratchSpace(spark), 4 * size("found.positions")
        ).toDF(key_col, boilerplate_col)
    # Use explode to avoid recomputation: the optimizer inlines plain columns into later filters, but not generators.
    with_metrics = docs.withColumn(key_col, page_key).withColumn(
        metrics_col, explode(array(text_metrics(text_or_empty())))
    )
    joined = with_metrics.join(boilerplate, key_col, "left")

    metrics = col(metrics_col)
    positions = col(boilerplate_col)["positions"]
    failed = (metrics.n_words < limits.words) | (
        100 * metrics.n_repeat_words > limits.repeat_percent * metrics.n_words
    )
    min_remaining_chars = greatest(
        limits.remaining_share * metrics.length, lit(limits.remaining_chars)
    )
    depleted = positions.isNotNull() & (
        metrics.length - col(boilerplate_col)["chars"] < min_remaining_chars
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    output_columns = {
        "text": when(positions.isNull(), col("text")).otherwise(
            drop_lines(split("text", "\n"), positions)
        ),
        "base_failed": failed,
        "n_boilerplate_lines": coalesce(array_size(positions), lit(0)).cast("long"),
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }
    return joined.withColumns(
        {name: metrics[name] for name in metric_names} | output_columns
    ).drop(key_col, boilerplate_col, metrics_col)


def text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics for a text.

    ``length`` counts all code points and ``word_chars`` counts those within words. ``n_dup_lines`` counts lines that
    contain a word and duplicate an earlier line. ``n_repeat_words`` counts words in 5-grams that occur more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        counts = {
            "length": length(text),
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                sliding_windows(words, SHINGLE_WORDS, xxhash64),
                _count_words_in_repeated_ngrams,
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words_of(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_ngrams(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Each one only counts words up to the next repeated n-gram, so overlaps count once.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (get(sorted_ngrams, index - 1).hash == ngram.hash) | (
                get(sorted_ngrams, index + 1).hash == ngram.hash
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = zip_with(
            starts,
            F.slice(starts, 2, size(starts)),
            lambda start, next_start: next_start - start,
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(SHINGLE_WORDS))
        )

    ngrams = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    return when(_count_duplicates(hashes) == 0, 0).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def _hash_lines(docs: DataFrame, page_key: Column) -> DataFrame:
    """Return one row per line with the hash of its normalised text. The hash is null for lines without letters."""
    pages = docs.select(page_key.alias("page"), "text")
    lines = pages.select(
        "page", posexplode(split("text", "\n")).alias("position", "line")
    )
    letters = lower(trim(regexp_replace("line", r"\P{L}+", " ")))
    line_hash = let(
        letters, lambda normalised: when(normalised != "", xxhash64(normalised))
    )
    return lines.select(
        "page.*",
        "position",
        line_hash.alias("line"),
        (length("line") + 1).alias("chars"),
    )


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return each ``page`` that has boilerplate, with a ``found`` struct of line ``positions`` and total ``chars``."""
    host_counts = (
        lines.filter("position = 0")
        .groupBy("host")
        .agg(count_distinct("text_hash").alias("host_documents"))
    )
    line_counts = (
        lines.dropna(subset="line")
        .groupBy("host", "line")
        .agg(count_distinct("text_hash").alias("documents"))
    )
    frequent_lines = lookup(
        line_counts.filter(col("documents") > limits.line_documents),
        host_counts,
        ["host"],
        "inner",
    )
    max_documents = least(
        limits.line_share * col("host_documents"), lit(limits.line_documents_at_most)
    )
    boilerplate_lines = lookup(
        lines,
        frequent_lines.filter(col("documents") > max_documents),
        ["host", "line"],
        "left_semi",
    )

    per_page = boilerplate_lines.groupBy("doc_id", "text_hash", "host").agg(
        collect_set(struct("position", "chars")).alias("lines")
    )
    total_chars = aggregate("lines.chars", lit(0), lambda acc, chars: acc + chars)
    summary = struct(
        col("lines.position").alias("positions"), total_chars.alias("chars")
    )
    return per_page.select(
        struct("doc_id", "text_hash", "host").alias("page"), summary.alias("found")
    )
