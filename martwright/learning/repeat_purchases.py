"""Predict which customers will order again within 180 days using logistic regression.

Training features are computed as of one horizon before the cutoff, and the label is whether the customer
ordered again before the cutoff. Orders created on or after the cutoff cannot leak into training.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
    when,
)

from martwright.learning.saving import save_model
from martwright.model import F_ORDER, Table
from martwright.schedule import PROPENSITY_CUTOFF
from martwright.sources.runs import Run
from martwright.sources.tables import Tables

PROPENSITIES = Table("repeat_propensities")

HORIZON = timedelta(days=180)
LOOKBACK_WINDOWS = (
    timedelta(days=30),
    timedelta(days=90),
    timedelta(days=180),
    timedelta(days=365),
)


def repeat_purchase_propensity(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    cutoff: date = PROPENSITY_CUTOFF,
) -> DataFrame:
    """Return each customer's probability of ordering in the 180 days from ``cutoff``, with the actual outcome.

    The report includes the area under the ROC curve.
    """
    train_cutoff = cutoff - HORIZON
    customers = (
        Tables(spark, warehouse_dir)[F_ORDER]
        .groupBy("customer_id")
        .agg(
            count_if(col("order_created_date") < cutoff).alias("past_orders"),
            _customer_features(cutoff).alias("standing"),
            _has_order_within_horizon(cutoff).alias("ordered_again"),
            _customer_features(train_cutoff).alias("trial_standing"),
            _has_order_within_horizon(train_cutoff).alias("came_back"),
        )
    )
    is_training_row = isnotnull("trial_standing")
    with Run(spark, output_dir) as run:
        customers, report = run.scratch.keep_and_measure(
            customers.filter("past_orders > 0"),
            examples=count_if(is_training_row),
            returning_examples=count_if(is_training_row & col("came_back")),
        )
        if 0 < report["returning_examples"] < report["examples"]:
            examples = customers.filter(is_training_row).select(
                array_to_vector("trial_standing").alias("features"),
                col("came_back").cast("double").alias("label"),
            )
            # With so few features, iteratively reweighted least squares takes a tenth of a gradient method's passes.
            fitted_model = GeneralizedLinearRegression(
                family="binomial", regParam=5e-3, tol=1e-4
            ).fit(examples)
            report["model"] = save_model(run, "repeat_purchase_model", fitted_model)
            # Reload the model to drop its training summary, which cannot be serialised to the executors.
            model = GeneralizedLinearRegressionModel.load(report["model"])
            predictions = model.transform(
                customers.withColumn("features", array_to_vector("standing"))
            )
            # Round for reproducibility: the last digits depend on floating-point summation order.
            propensity = F.round("prediction", 6)
        else:
            # With fewer than two classes in the training data, fall back to Laplace's rule of succession.
            predictions = customers
            propensity = lit(
                (report["returning_examples"] + 1) / (report["examples"] + 2)
            )

        results = predictions.select(
            "customer_id",
            "past_orders",
            "ordered_again",
            propensity.alias("propensity"),
        )
        report |= run.replace(PROPENSITIES, results, returned=count_if("ordered_again"))
        if 0 < report["returned"] < report["rows"]:
            outcomes = run[PROPENSITIES].withColumn(
                "label", col("ordered_again").cast("double")
            )
            report["area_under_roc"] = BinaryClassificationEvaluator(
                rawPredictionCol="propensity"
            ).evaluate(outcomes)
        return run.publish(report)[PROPENSITIES]


def _customer_features(cutoff: date) -> Column:
    """Aggregate a customer's orders before ``cutoff`` into a feature array, or null if there are none."""
    order_date = col("order_created_date")
    past_order_date = when(order_date < cutoff, order_date)
    order_count = count(past_order_date)
    recency = datediff(lit(cutoff), F.max(past_order_date))
    tenure = datediff(lit(cutoff), F.min(past_order_date))
    recent_counts = (
        count_if(past_order_date >= cutoff - lookback) for lookback in LOOKBACK_WINDOWS
    )
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = order_count * recency / tenure
    return when(
        order_count > 0,
        array(
            *map(
                log1p, (order_count, recency, tenure, expected_orders, *recent_counts)
            ),
            recency / tenure,
            recency,
        ),
    )


def _has_order_within_horizon(cutoff: date) -> Column:
    order_date = col("order_created_date")
    return count_if((order_date >= cutoff) & (order_date < cutoff + HORIZON)) > 0
