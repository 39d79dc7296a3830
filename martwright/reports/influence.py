"""PageRank on the bipartite graph of customers and the craftsmen they buy from.

Scores are scaled to a mean of 1. Because the graph is bipartite, only craftsman scores need to be
stored: each iteration propagates them to customers and back, and computes ``base + DAMPING**2 * inflow``,
where ``base`` is the constant term.

The edges are partitioned once by each endpoint, so iterations shuffle the scores rather than the edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from martwright.model import F_ORDER
from martwright.operators.joins import lookup
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables

DAMPING = 0.85

_TWO_HOP_DAMPING = DAMPING**2
# Target salt bucket size, used to spread the edges of high-degree nodes across tasks.
_EDGES_PER_CUT = 100_000


def craftsman_influence_rank(
    spark: SparkSession, warehouse_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute each craftsman's PageRank score, counting each customer once regardless of order volume.

    The relative error of every score is at most ``tolerance``. Iteration stops once every residual,
    divided by its base, is within ``tolerance``, which guarantees that bound.
    """
    if tolerance < 1e-9:
        raise ValueError("floating-point sums cannot reach a tolerance below 1e-9")
    scratch = ScratchSpace(spark)
    with ScratchSpace(spark) as edge_scratch:
        edges = edge_scratch.keep(
            Tables(spark, warehouse_dir)[F_ORDER]
            .select("customer_id", "craftsman_id")
            .distinct()
        )
        with _cache_partitioned_edges(
            edges, "craftsman_id"
        ) as edges_by_craftsman, _cache_partitioned_edges(
            edges, "customer_id"
        ) as edges_by_customer:
            scores = scratch.keep(_initialize_scores(edges_by_customer))
            for weight in _chebyshev_weights():
                error = F.max(F.abs(col("influence") - col("previous")) / col("base"))
                updated_scores = _run_iteration(
                    edges_by_craftsman, edges_by_customer, scores, weight
                )
                scores, metrics = scratch.keep_and_measure(updated_scores, error=error)
                if (metrics["error"] or 0) <= tolerance:
                    break
    return scores.select("craftsman_id", "count_customer", "influence")


@contextmanager
def _cache_partitioned_edges(edges: DataFrame, end: str) -> Iterator[DataFrame]:
    """Cache the edges with the ``degree`` of endpoint ``end``, partitioned by that endpoint and the salt ``cut``.

    Lost partitions are recomputed from the materialized edges.
    """
    edges_with_degree = lookup(
        edges, edges.groupBy(end).agg(count("*").alias("degree")), [end], "inner"
    )
    salted_edges = edges_with_degree.withColumn(
        "cut", pmod(xxhash64(*edges.columns), _salt_bucket_count())
    )
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_edges = (
        salted_edges.repartition(num_partitions, end, "cut")
        .sortWithinPartitions(end, "cut")
        .persist()
    )
    try:
        # The planner only sees a cache's partitioning once the cache is materialized.
        partitioned_edges.count()
        yield partitioned_edges
    finally:
        partitioned_edges.unpersist()


def _salt_bucket_count() -> Column:
    return ceil(col("degree") / _EDGES_PER_CUT)


def _propagate_shares(
    partitioned_edges: DataFrame, shares: DataFrame, end: str
) -> DataFrame:
    """Join each edge to the ``share`` of its endpoint ``end``, using the node's ``degree`` to salt the join."""
    salt = explode(sequence(lit(0), _salt_bucket_count() - 1)).alias("cut")
    return partitioned_edges.join(shares.select(end, "share", salt), [end, "cut"])


def _initialize_scores(edges_by_customer: DataFrame) -> DataFrame:
    """Initialize scores in proportion to ``base``, so that they already sum to the correct total."""
    base = (1 - DAMPING) * (1 + DAMPING * F.sum(1 / col("degree")))
    craftsmen = edges_by_customer.groupBy("craftsman_id").agg(
        count("*").alias("count_customer"), base.alias("base")
    )
    return craftsmen.withColumns(
        dict.fromkeys(("guess", "previous"), col("base") / (1 - _TWO_HOP_DAMPING))
    )


def _run_iteration(
    edges_by_craftsman: DataFrame,
    edges_by_customer: DataFrame,
    scores: DataFrame,
    weight: float,
) -> DataFrame:
    """Compute ``influence`` from the current estimate and derive the next estimate."""
    estimate = col("guess")
    previous = col("previous")
    craftsman_shares = scores.withColumns(
        {"share": estimate / col("count_customer"), "degree": col("count_customer")}
    )
    customer_shares = _propagate_shares(
        edges_by_craftsman, craftsman_shares, "craftsman_id"
    ).groupBy("customer_id")
    customer_shares = customer_shares.agg(
        avg("share").alias("share"), count("*").alias("degree")
    )
    contributions = _propagate_shares(edges_by_customer, customer_shares, "customer_id")
    inflows = contributions.groupBy("craftsman_id").agg(F.sum("share").alias("inflow"))

    influence = col("base") + _TWO_HOP_DAMPING * col("inflow")
    extrapolated = estimate + (influence - estimate) * 2 / (2 - _TWO_HOP_DAMPING)
    updates = {
        "influence": influence,
        "previous": estimate,
        "guess": previous + weight * (extrapolated - previous),
    }
    return scores.join(inflows, "craftsman_id").withColumns(updates).drop("inflow")


def _chebyshev_weights() -> Iterator[float]:
    """Yield Chebyshev semi-iteration weights (Golub and Varga, 1961).

    They improve the convergence factor per iteration from 0.72 to 0.31.
    """
    spectral_radius = _TWO_HOP_DAMPING / (2 - _TWO_HOP_DAMPING)
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
