"""Recommend popular craftsmen in each customer's favourite product type, since customers tend to stay with one craft.

Craftsmen are ranked by distinct buyers, both per product type and overall; the ``chart`` column
identifies the ranking. Each customer is recommended the top craftsmen they have not bought from, first
in their favourite type and then overall. Rankings are never truncated, so a customer who has bought
from nearly every craftsman is still recommended the remaining ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from martwright.model import D_PRODUCT, F_ORDER, Table
from martwright.operators.joins import lookup
from martwright.operators.ordering import with_global_row_number
from martwright.operators.winners import most_frequent
from martwright.plans.star import star
from martwright.schedule import RECOMMENDATION_CUTOFF
from martwright.sources.runs import Run
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Tables

RECOMMENDATIONS = Table("craftsman_recommendations")

# Key of the overall ranking. Per-type rankings use "type <product_type>".
OVERALL = "overall"


def craftsman_recommendations(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    cutoff: date = RECOMMENDATION_CUTOFF,
    places: int = 5,
) -> DataFrame:
    """Recommend up to ``places`` new craftsmen per customer, based on orders created before ``cutoff``.

    The report counts customers who later bought from a recommended craftsman, both for the model and for a baseline
    that uses only the overall ranking.
    """
    warehouse = Tables(spark, warehouse_dir)
    order_date = col("order_created_date")
    with Run(spark, output_dir) as run:
        past_orders = star(warehouse, D_PRODUCT, how="left").filter(order_date < cutoff)
        candidates = run.scratch.keep(
            recommend_new_craftsmen(past_orders, places, run.scratch)
        )
        report = run.replace(RECOMMENDATIONS, _top_k_per_customer(candidates, places))

        holdout = (
            warehouse[F_ORDER]
            .filter(order_date >= cutoff)
            .select("customer_id", "craftsman_id")
            .distinct()
        )
        baseline = _top_k_per_customer(
            candidates.filter(col("chart") == OVERALL), places
        )
        for metric, recommendations in {
            "hits": run[RECOMMENDATIONS],
            "baseline_hits": baseline,
        }.items():
            report[metric] = (
                recommendations.join(holdout, holdout.columns)
                .select("customer_id")
                .distinct()
                .count()
            )
        return run.publish(report)[RECOMMENDATIONS]


def recommend_new_craftsmen(
    orders: DataFrame, places: int, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate craftsmen that each customer has not bought from.

    The favourite-type and overall rankings each contribute at least their top ``places`` candidates, if available.
    ``score`` is the craftsman's share of the ranking's buyer counts, plus 1 in the favourite-type ranking.
    """
    ranking_key = concat(lit("type "), "product_type").alias("chart")
    purchases = scratch.keep(
        orders.select("customer_id", "craftsman_id", ranking_key).distinct()
    )
    purchased_pairs = purchases.select("customer_id", "craftsman_id").distinct()
    ranking_purchases = purchases.dropna().unionByName(
        purchased_pairs.withColumn("chart", lit(OVERALL))
    )
    buyer_counts = ranking_purchases.groupBy("chart", "craftsman_id").agg(
        count("*").alias("buyers")
    )
    rankings = scratch.keep(_rank_craftsmen(buyer_counts, scratch))

    type_counts = purchases.dropna().groupBy("customer_id", "chart").count()
    favourites = type_counts.groupBy("customer_id").agg(
        most_frequent("chart", "count").alias("favourite")
    )
    # For a customer who has bought from k craftsmen, the top k + places ranks contain enough new ones.
    depths = purchased_pairs.groupBy("customer_id").agg(
        (count("*") + places).alias("depth")
    )
    customer_ranking_keys = array_compact(array("favourite", lit(OVERALL)))
    customer_rankings = depths.join(favourites, "customer_id", "left").withColumn(
        "chart", explode(customer_ranking_keys)
    )
    candidates = _explode_ranks(customer_rankings).join(rankings, ["chart", "rank"])
    return candidates.join(
        purchased_pairs, ["customer_id", "craftsman_id"], "left_anti"
    ).drop("rank")


def _rank_craftsmen(buyer_counts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    numbered = with_global_row_number(
        buyer_counts, ["chart", desc("buyers"), "craftsman_id"], scratch
    )
    totals = numbered.groupBy("chart").agg(
        F.min("position").alias("first"), F.sum("buyers").alias("all_buyers")
    )
    score = col("buyers") / col("all_buyers") + (col("chart") != OVERALL).cast("int")
    rank = (col("position") - col("first")).alias("rank")
    return lookup(numbered, totals, ["chart"], "inner").select(
        "chart", rank, "craftsman_id", score.alias("score")
    )


def _explode_ranks(customer_rankings: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Explode to one row per rank in ``[0, depth)``, repartitioning in chunks to avoid skew from bulk buyers."""
    max_rank = col("depth") - 1
    chunks = customer_rankings.withColumn(
        "start", explode(sequence(lit(0), max_rank, lit(chunk_size)))
    )
    ranks = explode(
        sequence("start", least(col("start") + chunk_size - 1, max_rank))
    ).alias("rank")
    return chunks.repartition("customer_id", "start").select(
        "customer_id", "chart", ranks
    )


def _top_k_per_customer(candidates: DataFrame, places: int) -> DataFrame:
    """Return each customer's top ``places`` candidates. Spark applies the limit per task before the window shuffle."""
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "craftsman_id")
    )
    scores = candidates.groupBy("customer_id", "craftsman_id").agg(
        F.max("score").alias("score")
    )
    return scores.select(
        "customer_id", rank.alias("place"), "craftsman_id", "score"
    ).filter(col("place") <= places)
