"""Line-level deduplication: remove repeated runs of lines above a minimum length, across and within documents.

Documents are encoded as sequences of line ids. In their suffix array, the occurrences of a run of ``depth`` lines form
an interval in which adjacent suffixes have a longest common prefix (LCP) of at least ``depth`` lines. The earliest
occurrence in each interval is kept. Later occurrences that overlap or are adjacent are merged into maximal runs and
deleted. Implemented entirely with DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from martwright.llm.columns import (
    WHITE_SPACE,
    digest,
    document_key,
    let,
    unique_column_name,
    drop_lines,
)
from martwright.llm.sizing import broadcast_if_small, workspace
from martwright.llm.suffix_array import build_suffix_array
from martwright.operators.joins import lookup
from martwright.operators.ordering import with_window_columns
from martwright.sources.scratch import ScratchSpace

# Any run of more than 50 words is at least this long.
MIN_RUN_CHARS = 100

# Matches a line break before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![\x20\x09\x0B-\x0D]*+(?:\n|\z))"
_SEGMENT_KEY = ["doc_id", "text_hash", "stretch"]
_POSITIONS_PER_TASK = 2**16


def delete_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return every row of ``docs`` with duplicate line runs removed from ``text``, keeping the first occurrence.

    A line is deleted if it belongs to a run of at least ``min_chars`` characters (each line ending counts as one) that
    also starts earlier: in a document with a lower id, or earlier in the same document. Comparison ignores leading and
    trailing whitespace. Blank lines count as part of the preceding line.

    Adds or overwrites the columns ``n_deleted_lines``, ``deleted_runs`` (the zero-based ``first_line`` and ``n_lines``
    of each maximal run) and ``copied_from`` (the ids of the documents containing the first occurrences).

    Null and empty texts are unchanged, and a text that loses all its lines becomes empty. Duplicate rows count as one
    document and get the same result. Null ids sort first, and different texts with the same id are ordered by hash.
    """
    spark = docs.sparkSession
    key_col = unique_column_name(docs, "key")
    duplicates_col = unique_column_name(docs, "found")
    with workspace(spark) as scratch:
        suffixes, suffix_array = build_suffix_array(
            _candidate_segments(scratch.keep(_explode_lines(docs)), min_chars),
            _SEGMENT_KEY,
            scratch,
        )
        duplicates = _find_duplicate_runs(
            scratch.keep(_minimal_runs(suffixes, min_chars)), suffix_array, scratch
        )
        duplicates = broadcast_if_small(
            duplicates,
            ScratchSpace(spark),
            4 * size("found.lines") + 8 * size("found.sources"),
        )
    joined = docs.withColumn(key_col, document_key()).join(
        duplicates.toDF(key_col, duplicates_col), key_col, "left"
    )

    deleted_lines = coalesce(col(duplicates_col)["lines"], array())
    deduplicated_text = drop_lines(split("text", _LINE_BREAK), deleted_lines)
    output_columns = {
        "text": when(isnull(duplicates_col), col("text")).otherwise(deduplicated_text),
        "n_deleted_lines": size(deleted_lines).cast("long"),
        "deleted_runs": let(deleted_lines, _maximal_runs),
        "copied_from": coalesce(col(duplicates_col)["sources"], array()),
    }
    return joined.withColumns(output_columns).drop(key_col, duplicates_col)


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key.*", posexplode(split("text", _LINE_BREAK)).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        col("line") != ""
    )
    return trimmed.withColumns(
        {"symbol": digest(col("line")), "chars": length("line") + 1}
    ).drop("line")


def _candidate_segments(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return the segments of at least ``min_chars`` between unique lines. A duplicate run cannot span a unique line."""
    repeated_symbols = lines.groupBy("symbol").count().filter("count > 1")
    repeated_lines = lookup(lines, repeated_symbols, ["symbol"], "left_semi").distinct()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy("position")
    )
    segments = repeated_lines.withColumn("stretch", col("position") - row_number)
    sized_segments = segments.withColumn(
        "stretch_chars", F.sum("chars").over(Window.partitionBy(*_SEGMENT_KEY))
    )
    return sized_segments.filter(col("stretch_chars") >= min_chars)


def _minimal_runs(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``rank`` and ``depth`` of runs that would fall below ``min_chars`` without their first or last line.

    There are at most two per line, and every longer run is covered by the minimal runs it contains.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    with_offsets = suffixes.withColumn(
        "end", F.sum("chars").over(segment_window.orderBy("position"))
    )
    with_offsets = with_offsets.withColumn("start", col("end") - col("chars"))
    depth_bounds = {
        name: count("*")
        .over(segment_window.orderBy(offset_col).rangeBetween(0, min_chars - 1))
        .cast("int")
        for name, offset_col in (("fewest", "start"), ("most", "end"))
    }
    runs = with_offsets.withColumns(depth_bounds).filter(
        col("stretch_chars") - col("start") >= min_chars
    )
    depth = explode(sequence("fewest", greatest("fewest", "most")))
    return runs.select(
        struct("doc_id", "text_hash", "position").alias("at"),
        "rank",
        depth.alias("depth"),
    )


def _find_duplicate_runs(
    runs: DataFrame, suffix_array: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's duplicate ``lines`` and their ``sources``, excluding the first run per LCP interval."""
    entries = lookup(
        suffix_array,
        runs.groupBy("rank", "depth").agg(F.min("at").alias("first")),
        ["rank"],
        "inner",
    )
    is_interval_start = (col("lcp") < col("depth")).cast("long")
    block = floor(col("place") / _POSITIONS_PER_TASK)
    entries = scratch.keep(
        with_window_columns(
            scratch.keep(entries),
            "depth",
            ["place"],
            block,
            {"interval": is_interval_start},
        )
    )
    intervals = entries.groupBy("depth", "interval").agg(
        F.min("first").alias("original")
    )
    first_occurrences = lookup(
        entries, intervals, ["depth", "interval"], "inner"
    ).select("rank", "depth", "original")

    duplicate_runs = lookup(runs, first_occurrences, ["rank", "depth"], "inner").filter(
        col("at") > col("original")
    )
    line_positions = sequence("at.position", col("at.position") + col("depth") - 1)
    summary = struct(
        sort_array(array_distinct(flatten(collect_list(line_positions)))).alias(
            "lines"
        ),
        sort_array(collect_set("original.doc_id")).alias("sources"),
    )
    return duplicate_runs.groupBy(struct("at.doc_id", "at.text_hash").alias("key")).agg(
        summary.alias("found")
    )


def _maximal_runs(lines: Column) -> Column:
    run_starts = F.filter(
        lines, lambda line, index: ~get(lines, index - 1).eqNullSafe(line - 1)
    )
    run_ends = F.filter(
        lines, lambda line, index: ~get(lines, index + 1).eqNullSafe(line + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(
            first.alias("first_line"), (last - first + 1).alias("n_lines")
        ),
    )
