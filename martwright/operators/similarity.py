"""Exact similarity join for an edit distance of at most two, without an all-pairs comparison.

Each text is split into four segments. Two edits affect at most two of them, so a similar text contains the other two,
shifted by at most two characters. Each choice of two segments to omit gives a *signature*, and only texts that share one
are compared. All their edits fall in the omitted remainder (``rest``). If a signature's bucket is oversized, the remainder
is split recursively until each bucket is small or contains only similar texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    substring,
    when,
    xxhash64,
)

from martwright.operators.joins import lookup, union_all
from martwright.session import small_tasks
from martwright.sources.scratch import ScratchSpace

MAX_DISTANCE = 2

_SEGMENTS = 4
# A signature's bucket is oversized if it has more than this many texts from each side.
_MAX_BUCKET_SIZE = 8


def find_similar_texts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Find all pairs of texts in the same block with a Levenshtein distance of at most two.

    Both inputs must contain distinct rows of ``block`` and ``text``; ``left_df`` should be the smaller one.
    Returns ``block``, ``left_text``, ``right_text`` and ``distance``.
    """
    distance = levenshtein("left_text", "right_text", MAX_DISTANCE)
    return (
        find_candidate_pairs(left_df, right_df)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def find_candidate_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the candidate pairs for :func:`find_similar_texts`, once per shared signature."""
    scratch = ScratchSpace(left_df.sparkSession)
    is_left = col("is_left")
    is_oversized = col("crowded")
    entries_df = left_df.withColumn("is_left", lit(True)).unionByName(
        right_df.withColumn("is_left", lit(False))
    )
    entries_df = entries_df.withColumns(
        {"signature": xxhash64("block"), "rest": col("text")}
    )
    finalized_dfs = []
    while True:
        entries_df, entry_metrics = scratch.keep_and_measure(
            entries_df, rows=count("*")
        )
        min_side_count = least(count_if(is_left), count_if(~is_left))
        is_splittable = bool_or(~is_left & (length("rest") > MAX_DISTANCE))
        buckets_df = entries_df.groupBy("signature").agg(
            when(
                min_side_count > 0, (min_side_count > _MAX_BUCKET_SIZE) & is_splittable
            )
        )
        entries_df = lookup(
            entries_df,
            buckets_df.toDF("signature", "crowded").dropna(),
            ["signature"],
            "inner",
        )
        with small_tasks(left_df.sparkSession, entry_metrics["rows"]):
            entries_df, bucket_metrics = scratch.keep_and_measure(
                entries_df, crowded=count_if(is_oversized)
            )
        finalized_dfs.append(entries_df.filter(~is_oversized))
        if not bucket_metrics["crowded"]:
            break
        entries_df = _refine_signatures(entries_df.filter(is_oversized))

    entries_df = union_all(finalized_dfs)
    left_entries_df, right_entries_df = (
        entries_df.filter(side).select("signature", "block", "text")
        for side in (is_left, ~is_left)
    )
    pairs_df = left_entries_df.withColumnRenamed("text", "left_text").join(
        right_entries_df, ["signature", "block"]
    )
    return pairs_df.select("block", "left_text", col("text").alias("right_text"))


def _refine_signatures(entries_df: DataFrame) -> DataFrame:
    """Generate finer signatures for each entry. Left texts get a variant for each length change in the omitted segments."""
    first_segment, second_segment, first_delta, second_delta = map(
        col, ("first", "second", "grown_first", "grown_second")
    )
    length_deltas = when(col("is_left"), lit([-1, 0, 1])).otherwise(lit([0]))
    splits_df = (
        entries_df.withColumn("first", explode(lit(list(range(_SEGMENTS - 1)))))
        .withColumn("second", explode(sequence(first_segment + 1, lit(_SEGMENTS - 1))))
        .withColumn("grown_first", explode(length_deltas))
        .withColumn("grown_second", explode(length_deltas))
        # For adjacent segments, only the total length change matters.
        .filter(
            (second_segment > first_segment + 1)
            | (second_delta == 0)
            | (second_delta == first_delta)
        )
        .withColumn("length", length("rest") - first_delta - second_delta)
    )

    def get_offset(segment: Column) -> Column:
        return (segment * col("length") / _SEGMENTS).cast("int")

    middle_start = get_offset(first_segment + 1) + first_delta
    middle_length = get_offset(second_segment) - get_offset(first_segment + 1)
    prefix = left("rest", get_offset(first_segment))
    suffix = right("rest", col("length") - get_offset(second_segment + 1))
    middle = substring("rest", middle_start + 1, middle_length)
    without_middle = overlay(
        "rest", lit(""), greatest(middle_start, lit(0)) + 1, middle_length
    )
    remainder = substring(
        without_middle,
        length(prefix) + 1,
        length(without_middle) - length(prefix) - length(suffix),
    )
    signature = xxhash64(
        "signature", "length", first_segment, second_segment, prefix, middle, suffix
    )
    return splits_df.select(
        "block",
        "text",
        "is_left",
        signature.alias("signature"),
        remainder.alias("rest"),
    )
