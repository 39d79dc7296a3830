"""Suffix array and longest common prefix (LCP) construction over many sequences, using DataFrame prefix doubling.

Each round ranks all suffixes by a prefix, using the ranks of the shorter prefixes that compose it (Manber and
Myers, 1993). A distributed sort costs the same for four ranks as for two, so each round doubles the prefix length twice
(Dementiev, Kärkkäinen, Mehnert and Sanders, 2008). Only distinct prefixes are sorted, so duplicates cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
)

from martwright.operators.ordering import with_global_row_number
from martwright.sources.scratch import ScratchSpace

DOUBLINGS_PER_ROUND = 2
_PARTS = [f"part_{i}" for i in range(2**DOUBLINGS_PER_ROUND)]


def build_suffix_array(
    symbols_df: DataFrame, sequence_cols: Sequence[str], scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Sort all suffixes of all sequences. A suffix sorts before any longer suffix that starts with it.

    :param symbols_df: one row per element, with the ``sequence_cols``, a contiguous ``position`` and a ``symbol``.
    :return: two DataFrames. The first has the input rows with ``symbol`` replaced by the ``rank`` of the suffix starting
        there. The second has one row per ``rank``, with its one-based array index ``place`` and ``lcp``, the length of
        its common prefix with the previous suffix. Equal suffixes share a rank. Ranks are increasing but not consecutive.
    """
    sequence_window = Window.partitionBy(*sequence_cols).orderBy("position")
    ranked_df = symbols_df.withColumnRenamed("symbol", "rank")
    prefix_tables: list[DataFrame] = []
    previous_prefix_count = None
    while True:
        part_length = len(_PARTS) ** len(prefix_tables)
        part_ranks = {
            part: lead("rank", i * part_length).over(sequence_window)
            for i, part in enumerate(_PARTS)
        }
        has_more_symbols = (
            lead("position", len(_PARTS) * part_length)
            .over(sequence_window)
            .isNotNull()
        )
        extended_df = ranked_df.withColumns(
            part_ranks | {"goes_on": has_more_symbols}
        ).withColumn("parts", struct(*_PARTS))
        extended_df, unfinished_metrics = scratch.keep_and_measure(
            extended_df.drop("rank", *_PARTS), rows=count_if("goes_on")
        )
        # Ranks depend on the sort's range partition boundaries, so materialize them before use.
        sorted_df = extended_df.select("parts.*").distinct().orderBy(*_PARTS)
        prefixes_df = sorted_df.select(
            struct(*_PARTS).alias("parts"), monotonically_increasing_id().alias("rank")
        )
        prefixes_df, prefix_metrics = scratch.keep_and_measure(
            prefixes_df, rows=count("*")
        )
        prefix_tables.append(prefixes_df)
        ranked_df = extended_df.join(prefixes_df, "parts").drop("parts", "goes_on")
        if (
            not unfinished_metrics["rows"]
            or prefix_metrics["rows"] == previous_prefix_count
        ):
            return ranked_df, _longest_common_prefixes(prefix_tables, scratch)
        previous_prefix_count = prefix_metrics["rows"]


def _longest_common_prefixes(
    prefix_tables: list[DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Compute LCPs of adjacent suffixes, last round first: count equal leading parts, then expand the first mismatch."""
    positions_df = with_global_row_number(
        prefix_tables[-1].select("rank"), ["rank"], scratch
    ).withColumnRenamed("position", "place")
    previous_df = positions_df.select(
        (col("place") + 1).alias("place"), col("rank").alias("theirs")
    )
    pairs_df = positions_df.join(previous_df, "place", "left").withColumns(
        {"ours": col("rank"), "lcp": lit(0).cast("long")}
    )
    for round_index, prefixes_df in reversed(list(enumerate(prefix_tables))):
        parts_df = prefixes_df.select(
            "rank", array(*(col("parts")[part] for part in _PARTS))
        )
        for side in ("ours", "theirs"):
            pairs_df = pairs_df.join(parts_df.toDF(side, f"{side}_parts"), side, "left")
        current_parts, previous_parts = col("ours_parts"), col("theirs_parts")
        equal_mask = sum(
            (current_parts[i] == previous_parts[i]).eqNullSafe(True).cast("int") * 2**i
            for i in range(len(_PARTS))
        )
        # Count the trailing ones in the bitmask of equal parts.
        leading_matches = bit_count(col("equal").bitwiseXOR(col("equal") + 1)) - 1
        pairs_df = pairs_df.withColumn("equal", equal_mask).select(
            "rank",
            "place",
            (
                col("lcp") + leading_matches.cast("long") * len(_PARTS) ** round_index
            ).alias("lcp"),
            get(current_parts, leading_matches).alias("ours"),
            get(previous_parts, leading_matches).alias("theirs"),
        )
    return pairs_df.select("rank", "place", "lcp")
