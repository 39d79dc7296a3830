"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from martwright.operators.joins import lookup
from martwright.sources.scratch import ScratchSpace


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` that has an edge to another node, labelled with its connected ``component``.

    Each iteration maps every node to a leader, the first among itself and its neighbours by a sort key,
    and keeps only the edges between different leaders. A random order is expected to remove a constant
    fraction of the nodes for any graph shape, so even a chain needs only O(log n) iterations.

    :param edges_df: the edge list, as two columns of node ids.
    """
    leader_mappings = []
    edges_df = edges_df.toDF("node", "neighbour")
    while True:
        edges_df, metrics = scratch.keep_and_measure(
            edges_df.filter("node <> neighbour").distinct(), size=count("*")
        )
        if leader_mappings and not metrics["size"]:
            break
        # The first iteration orders by id, which immediately resolves components whose nodes all link to their lowest id.
        sort_key = (
            xxhash64("neighbour", lit(len(leader_mappings)))
            if leader_mappings
            else col("neighbour")
        )
        leader_mappings.append(_select_leaders(edges_df, sort_key))
        for endpoint in edges_df.columns:
            with_leader_df = lookup(
                edges_df,
                leader_mappings[-1].toDF(endpoint, "leader"),
                [endpoint],
                "inner",
            )
            edges_df = with_leader_df.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )

    labels_df = leader_mappings.pop()
    for leaders_df in reversed(leader_mappings):
        joined_df = lookup(leaders_df, labels_df.toDF("leader", "final"), ["leader"])
        labels_df = joined_df.select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return labels_df.toDF("node", "component")


def _select_leaders(edges_df: DataFrame, sort_key: Column) -> DataFrame:
    endpoints_df = edges_df.select(array("node", "neighbour").alias("ends"))
    candidates_df = endpoints_df.withColumn("node", explode("ends")).withColumn(
        "neighbour", explode("ends")
    )
    return candidates_df.groupBy("node").agg(
        F.min(struct(sort_key.alias("order"), "neighbour"))["neighbour"].alias("leader")
    )
