"""Tests comparing the operators with brute-force reference results."""

import random
from datetime import datetime
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import collect_list, desc, sort_array

from martwright.functions.text import row_hash
from martwright.model import Table
from martwright.operators.components import connected_components
from martwright.operators.merge import always, if_different
from martwright.operators.ordering import (
    with_window_columns,
    magnitude_bucket,
    with_global_row_number,
)
from martwright.operators.similarity import find_candidate_pairs, find_similar_texts
from martwright.sources.changes import id_before_run, merge_into, read_with_actions
from martwright.sources.runs import Run
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import create_literal_df
from tests.comparing import assert_same_rows, edit_distance

LABELS = Table(
    "labels",
    {"id": "bigint", "code": "string", "label": "string", "load_dttm": "timestamp_ntz"},
    id="id",
    key=("code",),
    overwritten=("label",),
)
NOW = datetime(2025, 1, 1, 3, 0)


def make_stored_labels(spark, *codes):
    return create_literal_df(
        spark,
        LABELS.schema,
        [(row_id, code, "old", None) for row_id, code in enumerate(codes, 1)],
    )


def merge_labels(target_df, source_df, update_condition=always):
    """Merge the source into the target and return the labels with their pre-merge IDs, plus any rejected rows."""
    run = Run(target_df.sparkSession)
    run.replace(LABELS, target_df)
    merge_into(run, LABELS, run.located(LABELS), source_df, NOW, update_condition)
    labels_df = read_with_actions(run, LABELS).withColumn("id", id_before_run(LABELS))
    return labels_df.unionByName(run[LABELS.rejects].drop("run_id"))


def test_merge_follows_sql_semantics_for_nulls_and_duplicate_keys(spark):
    target_df = make_stored_labels(spark, "once", "once", "twice", "never", None)
    source_rows = [
        ("once", None),
        ("twice", "a"),
        ("twice", "a"),
        ("new", "b"),
        ("new", "b"),
        (None, "c"),
    ]
    assert_same_rows(
        merge_labels(
            target_df,
            create_literal_df(spark, "code string, label string", source_rows),
        ),
        [
            (1, "once", None, NOW, "updated"),
            (2, "once", None, NOW, "updated"),
            (3, "twice", "old", None, "conflict"),
            (4, "never", "old", None, "kept"),
            (5, None, "old", None, "kept"),
            *[(None, "twice", "a", NOW, "rejected")] * 2,
            *[(None, "new", "b", NOW, "inserted")] * 2,
            (None, None, "c", NOW, "inserted"),
        ],
    )


def test_conditional_upsert_sets_load_timestamp_only_on_new_or_changed_rows(spark):
    source_df = create_literal_df(
        spark,
        "code string, label string",
        [("same", "old"), ("emptied", None), ("new", "b")],
    )
    assert_same_rows(
        merge_labels(
            make_stored_labels(spark, "same", "emptied", "never"),
            source_df,
            if_different,
        ),
        [
            (1, "same", "old", None, "unchanged"),
            (2, "emptied", None, NOW, "updated"),
            (3, "never", "old", None, "kept"),
            (None, "new", "b", NOW, "inserted"),
        ],
    )


def test_row_hash_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    texts = [None, "", "-", "0:", "1:a", "a", "aa"]
    df = create_literal_df(
        spark, "a string, b string", [(a, b) for a in texts for b in texts]
    )
    assert df.select(row_hash(df.columns)).distinct().count() == len(texts) ** 2


def test_running_totals_and_lag_values_span_buckets(spark):
    values = {"a": sorted(random.Random(1).sample(range(-9000, 9000), 600)), "b": [5]}
    df = spark.createDataFrame(
        [(group, v) for group in values for v in values[group]],
        "group string, value int",
    )
    assert_same_rows(
        with_window_columns(
            df,
            "group",
            ["value"],
            magnitude_bucket("value"),
            {"total": "value"},
            {"before": "value"},
        ),
        [
            (group, *row)
            for group, vs in values.items()
            for row in zip(vs, accumulate(vs), [None, *vs], strict=False)
        ],
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    numbered_df = with_global_row_number(
        spark.range(1000).repartition(4), [desc("id")], ScratchSpace(spark)
    )
    assert_same_rows(numbered_df, [(row_id, 1000 - row_id) for row_id in range(1000)])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(2).sample(range(1000, 1400), 400)
    groups = [
        list(range(400)),
        shuffled_nodes,
        [2000, 2001, 2002],
        list(range(3000, 3100)),
    ]
    edges = [
        *pairwise(groups[0]),
        *pairwise(shuffled_nodes),
        *pairwise([*groups[2], 2000]),
        *((3099, n) for n in groups[3]),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (7000, 7000)]), ScratchSpace(spark)
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node"))
    )
    assert sorted(group for _, group in members_df.collect()) == sorted(
        map(sorted, groups)
    )


@pytest.mark.parametrize("size", [40, 300, 1500])
def test_similarity_join_finds_all_matches_regardless_of_split_depth(spark, size):
    rng = random.Random(size)

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "🎁"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text or "a"

    right = sorted(
        {"".join(rng.choices("abé🎁", k=rng.randint(1, 16))) for _ in range(size)}
    )
    left = {add_typos(rng.choice(right)) for _ in range(150)}
    join_inputs = (
        [(1, text) for text in left] + [(2, right[0])],
        [(1, text) for text in right],
    )
    pairs = (
        (1, a, b, edit_distance(a, b))
        for a in left
        for b in right
        if abs(len(a) - len(b)) <= 2
    )
    assert_same_rows(
        find_similar_texts(
            *(
                spark.createDataFrame(rows, "block int, text string")
                for rows in join_inputs
            )
        ),
        [pair for pair in pairs if pair[3] <= 2],
    )


def test_candidate_pairs_scale_linearly_for_names_with_common_prefix(spark):
    rng = random.Random(1)
    names = [
        "maximiliana von der " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(2000)
    ]
    rows = [(1, name) for name in names]
    input_dfs = (
        spark.createDataFrame(rows[:size], "block int, text string")
        for size in (1000, 2000)
    )
    small_count, large_count = (
        find_candidate_pairs(df, df).count() for df in input_dfs
    )
    assert large_count < 2.5 * small_count and large_count < 50 * len(names)
