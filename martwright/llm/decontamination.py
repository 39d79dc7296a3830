"""Benchmark decontamination: find short items inside long documents by MinHash containment search.

A fixed-length sketch covers less of a document as the document grows, so it would miss short items. As in LSH
Ensemble (Zhu, Nargesian, Pu and Miller, 2016), sets are therefore partitioned by size, and the search is tuned for the
worst case of each partition. A document's partition determines the length of its bottom-k MinHash sketch. An item's
partition determines how many of the sketch's hashes it must match. Candidates are then verified by comparing their
shingles as strings, so there are no false positives. Everything is implemented with DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    lower,
    map_from_arrays,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    xxhash64,
)

from martwright.llm.columns import (
    SHINGLE_WORDS,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
    sliding_windows,
    words_of,
)
from martwright.llm.sizing import broadcast_if_small, workspace
from martwright.sources.scratch import ScratchSpace

MIN_CONTAINMENT = 0.75
MISS_RATE = 1e-4

# Set sizes within a partition differ by at most this factor.
_PARTITION_RATIO = 1.1
_WORD = r"[\p{L}\p{M}\p{N}]+"


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Annotate every row of ``docs`` with the benchmark ``items`` (``item_id``, ``text``) it contains.

    A document contains an item if it has at least ``min_containment`` of the item's distinct shingles of ``width``
    words, ignoring case and punctuation. Adds or overwrites the columns ``contaminated``, ``item_ids`` (ascending) and
    ``containment`` (the maximum over the matched items, or 0 if there are none).

    A text shorter than ``width`` words is a single shingle, so such an item only matches a document with exactly those
    words. Null texts and texts without words match nothing. Duplicate rows get the same result, and a null id is
    treated like any other id.

    :param miss_rate: the maximum false negative rate for an item right at the containment threshold. The rate for
        complete copies is far lower.
    """
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_containment must be in (0, 1] and miss_rate in (0, 1)")
    spark = docs.sparkSession
    threshold = Fraction(min_containment).limit_denominator(10_000)
    key_col = unique_column_name(docs, "key")
    found_col = unique_column_name(docs, "found")
    texts = docs.select(document_key().alias("key"), "text")
    with workspace(spark) as scratch:
        items, metrics = scratch.keep_and_measure(
            _item_shingle_sets(items, width), partitions=collect_set("partition")
        )
        candidates = scratch.keep(
            _find_candidate_pairs(
                texts,
                items,
                metrics["partitions"],
                threshold,
                width,
                miss_rate,
                scratch,
            )
        )
        matches = _verify_candidates(
            texts, items, candidates, threshold, width, scratch
        )
        matches = broadcast_if_small(matches, ScratchSpace(spark), 32 * size("found"))
    joined = docs.withColumn(key_col, document_key()).join(
        matches.toDF(key_col, found_col), key_col, "left"
    )
    result_columns = {
        "contaminated": isnotnull(found_col),
        "item_ids": coalesce(array_distinct(col(found_col)["item_id"]), array()),
        "containment": coalesce(array_max(col(found_col)["containment"]), lit(0.0)),
    }
    return joined.withColumns(result_columns).drop(key_col, found_col)


def required_hits(overlap: int, coverage: float, miss_rate: float) -> int:
    """Return how many of ``overlap`` shared shingles must appear in a sketch, with a minimum of 1.

    This is the largest count that a sketch sampling a ``coverage`` fraction of its document reaches with probability
    at least ``1 - miss_rate``.
    """
    log_prob = overlap * math.log1p(-coverage)
    cumulative_prob = 0.0
    for hits in range(overlap):
        cumulative_prob += math.exp(log_prob)
        if cumulative_prob > miss_rate:
            return max(hits, 1)
        log_prob += math.log((overlap - hits) / (hits + 1) * coverage / (1 - coverage))
    return overlap


def _shingles(
    width: int, combine: Callable[..., Column] = partial(concat_ws, " ")
) -> Column:
    casefolded = replace(lower(text_or_empty()), lit("ß"), lit("ss"))
    return array_distinct(
        let(
            words_of(casefolded, _WORD),
            lambda words: sliding_windows(words, width, combine),
        )
    )


def _size_partition(hashes_col: str) -> Column:
    return floor(log(_PARTITION_RATIO, size(hashes_col)))


def _item_shingle_sets(items: DataFrame, width: int) -> DataFrame:
    items_with_words = (
        items.select("item_id", "text").filter(col("text").rlike(_WORD)).distinct()
    )
    item_sets = items_with_words.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        _shingles(width).alias("item_shingles"),
        _shingles(width, xxhash64).alias("hashes"),
    )
    return item_sets.withColumn("partition", _size_partition("hashes"))


def _find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    partitions: list[int],
    threshold: Fraction,
    width: int,
    miss_rate: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the (document ``key``, ``item``) pairs where the document's sketch has enough of the item's hashes."""
    min_overlaps = {
        partition: math.ceil(threshold * math.ceil(_PARTITION_RATIO**partition))
        for partition in partitions or [0]
    }
    # The shortest items determine the fraction of each document that its sketch must cover.
    coverage = 1 - miss_rate ** (1 / min(min_overlaps.values()))
    min_hits = [
        required_hits(overlap, coverage, miss_rate) for overlap in min_overlaps.values()
    ]
    min_hits = map_from_arrays(
        lit(list(min_overlaps)).cast("array<long>"), lit(min_hits)
    )[col("partition")]
    index = broadcast_if_small(
        items.select(
            "item", min_hits.alias("required"), explode("hashes").alias("hash")
        ),
        scratch,
    )

    sorted_hashes = texts.select(
        "key", sort_array(_shingles(width, xxhash64)).alias("hashes")
    )
    sketch_length = ceil(
        coverage * F.pow(_PARTITION_RATIO, _size_partition("hashes") + 1)
    ).cast("int")
    sketches = sorted_hashes.select(
        "key", explode(F.slice("hashes", 1, sketch_length)).alias("hash")
    )
    hits = sketches.join(index, "hash").groupBy("key", "item", "required").count()
    return hits.filter("count >= required").select("key", "item")


def _verify_candidates(
    texts: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    width: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Check exact containment and return each matching document ``key`` with the items ``found`` in it."""
    candidate_docs = candidates.groupBy("key").agg(collect_list("item").alias("items"))
    candidate_docs = texts.join(
        broadcast_if_small(candidate_docs, scratch, 32 * size("items")), "key"
    )
    shingled = candidate_docs.select("key", "items", _shingles(width).alias("shingles"))
    item_bytes = octet_length(concat_ws(" " * 16, "item_shingles"))
    item_sets = broadcast_if_small(
        items.select("item", "item_shingles"), scratch, item_bytes
    )
    pairs = shingled.select("key", "shingles", explode("items").alias("item")).join(
        item_sets, "item"
    )

    overlap, item_size = (
        size(shingles).cast("long")
        for shingles in (array_intersect("shingles", "item_shingles"), "item_shingles")
    )
    verified_pairs = pairs.filter(
        overlap * threshold.denominator >= item_size * threshold.numerator
    )
    match = struct("item.item_id", (overlap / item_size).alias("containment"))
    return verified_pairs.groupBy("key").agg(
        sort_array(collect_set(match)).alias("found")
    )
