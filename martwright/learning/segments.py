"""Segment customers for marketing using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from martwright.model import Table
from martwright.plans.activity import compute_buying_activity
from martwright.schedule import REPORT_DATE
from martwright.sources.runs import Run
from martwright.sources.tables import Tables

SEGMENTED_CUSTOMERS = Table("customer_segments")
SEGMENT_CENTRES = Table("segment_centres")

MEASURES = ("recency_days", "count_order", "customer_money")


def customer_segments(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Assign each customer to a segment, and write each segment's size and centroid.

    Features are log-transformed and standardised so that neither monetary value nor bulk buyers dominate.
    """
    log_features = {
        measure: log1p(greatest(col(measure).cast("double"), lit(0.0)))
        for measure in MEASURES
    }
    with Run(spark, output_dir) as run:
        customers, report = run.scratch.keep_and_measure(
            compute_buying_activity(Tables(spark, warehouse_dir), report_date),
            customers=count("*"),
            means=array(*map(avg, log_features.values())),
            deviations=array(*map(stddev_pop, log_features.values())),
        )
        feature_stats = zip(
            log_features.values(), report["means"], report["deviations"], strict=True
        )
        scaled_features = [
            (feature - lit(mean)) / (stddev or 1.0)
            for feature, mean, stddev in feature_stats
        ]

        customer_features = customers.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        if report["customers"] > 1:
            kmeans = KMeans(
                k=segments, predictionCol="segment", seed=1, maxIter=100, tol=0.01
            )
            assignments = kmeans.fit(customer_features).transform(customer_features)
        else:
            assignments = customer_features.withColumn("segment", lit(0))
        run.replace(SEGMENTED_CUSTOMERS, assignments.drop("features"))

        typical_values = (
            expm1(avg(feature)).alias(f"typical_{measure}")
            for measure, feature in log_features.items()
        )
        centroid = array(*map(avg, scaled_features)).alias("centre")
        by_segment = run[SEGMENTED_CUSTOMERS].groupBy("segment")
        run.replace(
            SEGMENT_CENTRES,
            by_segment.agg(count("*").alias("customers"), centroid, *typical_values),
        )
        return run.publish(report)[SEGMENTED_CUSTOMERS]
