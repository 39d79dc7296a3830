"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping by connected components.

Each document is represented by its set of distinct shingles of ``width`` words, with A-Z lowercased. A shorter document
is a single shingle. Null texts and texts without words have empty sets and match nothing. Shingles are compared as
64-bit hashes. Rows with a null id are excluded. Rows that share an id count as one document, using the text with the
smallest SHA-256.

Identical texts are deduplicated before the join. Candidate pairs come from :mod:`martwright.llm.segment_index` and are
verified against their shingle sets.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from martwright.llm import segment_index
from martwright.llm.columns import SHINGLE_WORDS, digest, text_or_empty
from martwright.llm.shingle_sets import build_shared_shingle_sets
from martwright.llm.sizing import broadcast_if_small, workspace
from martwright.operators.components import connected_components
from martwright.operators.joins import (
    skew_safe_semi_join,
    lookup,
    clear_output_partitioning,
)
from martwright.sources.scratch import ScratchSpace

MIN_SIMILARITY = 0.75

# Maximum number of leaders each set is compared with in the first pass. The second pass handles all other candidates.
_LEADERS = 3
_SHINGLES_PER_BUNDLE = 2**13


class Links(NamedTuple):
    """``pairs`` of similar texts (``left_id`` < ``right_id``, ``similarity``) and their ``members``.

    A text's id is the lowest id of the documents with that text. ``members`` has the columns ``doc_id``, ``text_id``
    and ``n_shingles``.
    """

    pairs: DataFrame
    members: DataFrame


def jaccard_links(
    docs: DataFrame, threshold: float = MIN_SIMILARITY, width: int = SHINGLE_WORDS
) -> Links:
    """Return every pair of distinct texts with a Jaccard similarity of at least ``threshold``.

    The pair count is quadratic in the size of a near-duplicate group. Use :func:`jaccard_components` if you only need
    the groups.
    """
    with workspace(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, threshold, width, scratch)
        result_scratch = ScratchSpace(docs.sparkSession)
        candidates = join.probes.toDF("key", "left").join(
            join.listed.withColumnRenamed("text_id", "right"), "key"
        )
        return Links(
            result_scratch.keep(join.verified(_canonicalize_pairs(candidates))),
            result_scratch.keep(join.members.drop("n_rows")),
        )


def jaccard_components(
    docs: DataFrame, threshold: float = MIN_SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the lowest id in the connected component) and ``n_rows`` per ``doc_id``.

    Components are exact, but large groups are not expanded into all their pairs. The first pass compares each set with
    a few leaders, which connects most of a group. The second compares only candidates still in different groups.
    """
    with workspace(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, threshold, width, scratch)
        sets = join.sets.select(
            "text_id", "size", "shared", col("text_id").alias("group")
        )
        sets = scratch.keep(
            _merged(
                sets,
                join.verified(join.pairs_with_leaders()).drop("similarity"),
                scratch,
            )
        )
        sets = scratch.keep(_merged(sets, join.links_between_groups(sets), scratch))
        min_ids = lookup(
            sets,
            sets.groupBy("group").agg(F.min("text_id").alias("lowest")),
            ["group"],
            "inner",
        )

        labelled = lookup(
            join.members, min_ids.select("text_id", "lowest"), ["text_id"]
        )
        component_id = when(col("n_shingles") == 0, col("doc_id")).otherwise(
            coalesce("lowest", "text_id")
        )
        components = labelled.select(
            "doc_id", "n_shingles", component_id.alias("component_id"), "n_rows"
        )
        return ScratchSpace(docs.sparkSession).keep(components)


def drop_near_copies(
    docs: DataFrame, threshold: float = MIN_SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component (see :func:`jaccard_components`), keeping the lowest id.

    Rows with a null id are retained.
    """
    components = jaccard_components(docs, threshold, width)
    scratch = ScratchSpace(docs.sparkSession)
    duplicate_ids = components.filter("doc_id <> component_id OR n_rows > 1").select(
        "doc_id"
    )
    repeated_canonical_ids = components.filter(
        "doc_id = component_id AND n_rows > 1"
    ).select("doc_id")
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids, scratch), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(repeated_canonical_ids, scratch), "doc_id", "left_semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        min_by(struct("*"), digest(text_or_empty())).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


class _SimilarityJoin:
    """Similarity join state for one corpus: shingle ``sets``, index ``probes`` and the probed postings (``listed``)."""

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, scratch: ScratchSpace
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be in (0, 1]")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._scratch = scratch
        members, sets = build_shared_shingle_sets(docs, width, self._threshold, scratch)
        sizes = sets.select("text_id", col("size").alias("n_shingles"))
        self.members = lookup(members, sizes, ["text_id"], "inner").select(
            "doc_id", "text_id", "n_shingles", "n_rows"
        )
        self.sets = sets.withColumn("shared", size("shingles").cast("long")).filter(
            "shared > 0"
        )

        index = segment_index.build_postings(self.sets, self._threshold)
        self.probes = scratch.keep(
            segment_index.probes(self.sets, index, self._threshold)
        )
        # A posting list's leader is the probing set with the most slack, as it is the most likely to match.
        leader_priority = struct(
            segment_index.scaled_slack(col("shared"), col("size"), self._threshold),
            "text_id",
        )
        leader_candidates = self.probes.join(
            self.sets.select("text_id", leader_priority.alias("leader")), "text_id"
        )
        leaders = leader_candidates.groupBy("key").agg(F.max("leader").alias("leader"))
        self.listed = scratch.keep(lookup(index, leaders, ["key"], "inner"))

    def pairs_with_leaders(self) -> DataFrame:
        leader_pairs = (
            self.listed.filter("text_id <> leader.text_id")
            .select("text_id", "leader")
            .distinct()
        )
        ranked = leader_pairs.withColumn(
            "number",
            row_number().over(Window.partitionBy("text_id").orderBy(desc("leader"))),
        )
        top_pairs = ranked.filter(col("number") <= _LEADERS)
        return _canonicalize_pairs(
            top_pairs.select(
                col("text_id").alias("left"), col("leader.text_id").alias("right")
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` of text ids that meet the threshold, with their similarity."""
        paired = _join_pair_details(
            pairs, self.sets.select("text_id", "size", "shingles")
        )
        overlap = size(array_intersect("left_shingles", "right_shingles"))
        similarity = overlap / (col("left_size") + col("right_size") - overlap)
        links = paired.filter(self._suffices(overlap)).select(
            "left", "right", similarity
        )
        return links.toDF("left_id", "right_id", "similarity")

    def links_between_groups(self, sets: DataFrame) -> DataFrame:
        """Return the pairs of groups connected by at least one similar pair, given each set's ``group``.

        In the posting lists, sets with the same group and size collapse into one *cell*, which keeps the lists short
        even for large groups. Cells that share a key are compared in size-bounded buckets (*bundles*), and the
        comparison of two bundles short-circuits on the first match.
        """
        bucket_counts = sets.groupBy("group", "size").agg(
            ceil(F.sum("shared") / _SHINGLES_PER_BUNDLE).alias("cuts")
        )
        # Cells sort by bucket count, so the left side of a pair, whose sets are shuffled again, is the smaller one.
        cell = struct("cuts", "group", "size").alias("cell")
        bucket = pmod(xxhash64("text_id"), "cuts").alias("cut")
        bucketed = lookup(sets, bucket_counts, ["group", "size"], "inner").select(
            "text_id", "shared", cell, bucket
        )
        bucketed = self._scratch.keep(bucketed)

        def aggregate_by_cell(entries: DataFrame, side: str) -> DataFrame:
            cell_entries = (
                entries.join(bucketed, "text_id")
                .groupBy("key", "cell")
                .agg(F.max("shared"))
            )
            return clear_output_partitioning(
                cell_entries.select("*", "cell.size").toDF(
                    "key", side, f"{side}_shared", f"{side}_size"
                )
            )

        cell_pairs = aggregate_by_cell(self.probes, "left").join(
            aggregate_by_cell(self.listed, "right"), "key"
        )
        cross_group_pairs = cell_pairs.filter("left.group <> right.group").filter(
            self._suffices(least("left_shared", "right_shared"))
        )
        candidates = self._scratch.keep(_canonicalize_pairs(cross_group_pairs))

        candidate_cells = candidates.select(
            explode(array("left", "right")).alias("cell")
        )
        members = self.sets.join(
            skew_safe_semi_join(bucketed, candidate_cells, ["cell"]), "text_id"
        )
        bundles = members.groupBy(struct("cell", "cut").alias("bundle"))
        bundles = bundles.agg(
            F.max("size").alias("size"), collect_list("shingles").alias("sets")
        )
        for side in ("left", "right"):
            exploded = candidates.withColumn(
                "cut", explode(sequence(lit(0), col(side)["cuts"] - 1))
            )
            candidates = exploded.withColumn(
                side, struct(col(side).alias("cell"), "cut")
            )

        def has_right_match(left_set: Column) -> Column:
            return exists(
                "right_sets",
                lambda right_set: self._suffices(
                    size(array_intersect(left_set, right_set))
                ),
            )

        linked = _join_pair_details(candidates, bundles).filter(
            exists("left_sets", has_right_match)
        )
        return linked.select(
            col("left.cell.group").alias("left"), col("right.cell.group").alias("right")
        )

    def _suffices(self, overlap: Column) -> Column:
        overlap = overlap.cast("long")
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (col("left_size") + col("right_size")) * numerator
        )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    ordered_columns = least("left", "right").alias("left"), greatest(
        "left", "right"
    ).alias("right")
    return pairs.filter(col("left") != col("right")).select(*ordered_columns).distinct()


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both sides as ``left_...`` and ``right_...``, using its first column as the join key."""
    for side in ("left", "right"):
        pairs = lookup(
            pairs,
            details.toDF(side, *(f"{side}_{name}" for name in details.columns[1:])),
            [side],
            "inner",
        )
    return pairs


def _merged(sets: DataFrame, links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Relabel ``sets`` so that all groups connected by ``links`` share one ``group``."""
    merged = lookup(
        sets, connected_components(links, scratch).toDF("group", "merged"), ["group"]
    )
    return merged.withColumn("group", coalesce("merged", "group")).drop("merged")
