"""Predict order completion time from the features available when the order is placed.

Log completion days are regressed on log price for each product type, with an additive per-craftsman
effect. Transforming back to days estimates the median, which minimises absolute error. The model is
stored as two tables fitted with aggregations, so it scales to any number of craftsmen.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    nullif,
    percentile,
    regr_sxx,
    regr_sxy,
    when,
    zeroifnull,
)

from martwright.functions.orders import completion_days, has_status
from martwright.model import Table
from martwright.plans.star import priced_orders
from martwright.schedule import FORECAST_CUTOFF
from martwright.sources.runs import Run
from martwright.sources.tables import Report, Tables

TYPE_COEFFICIENTS = Table("completion_model_types")
CRAFTSMAN_EFFECTS = Table("completion_model_craftsmen")
FORECASTS = Table("completion_forecasts")

# Sentinel value that the order systems send for an unknown price.
PLACEHOLDER_PRICE = Decimal("999999999.99")
# Shrinks slopes and craftsman effects towards zero, as if this many extra orders had shown no effect.
PRIOR_ORDERS = 2


def completion_time_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
    placeholder_price: Decimal = PLACEHOLDER_PRICE,
) -> DataFrame:
    """Train on orders completed before ``cutoff`` and predict completion days for orders created on or after it.

    A price equal to ``placeholder_price`` is treated as missing.
    The report includes the mean absolute error of the model and of a baseline that predicts the training median.
    """
    actual_days = when(has_status("done") & (completion_days() >= 0), completion_days())
    cleaned_columns = {
        "actual_days": actual_days,
        "product_price": nullif("product_price", lit(placeholder_price)),
    }
    orders = priced_orders(Tables(spark, warehouse_dir)).withColumns(cleaned_columns)
    with Run(spark, output_dir) as run:
        train_stats = train(
            run,
            orders.filter(
                isnotnull("actual_days") & (col("order_completion_date") < cutoff)
            ),
        )
        predictions = with_predicted_days(
            orders.filter(col("order_created_date") >= cutoff), run, train_stats
        )
        metrics = run.replace(
            FORECASTS,
            predictions.select("order_id", "actual_days", "predicted_days"),
            error=avg(F.abs(col("actual_days") - col("predicted_days"))),
            baseline_error=avg(
                F.abs(col("actual_days") - lit(train_stats["median_days"]))
            ),
        )
        return run.publish(train_stats | metrics)[FORECASTS]


def train(run: Run, completed_orders: DataFrame) -> Report:
    """Fit and write the two model tables, and return the global statistics needed for prediction and evaluation."""
    log_days = log1p("actual_days")
    examples, train_stats = run.scratch.keep_and_measure(
        completed_orders.select(
            "product_type", "product_price", "craftsman_id", "actual_days"
        ),
        examples=count("*"),
        mean_log_days=coalesce(avg(log_days), lit(0.0)),
        median_days=percentile("actual_days", 0.5),
    )
    slope = regr_sxy(log_days, _log_price()) / (
        regr_sxx(log_days, _log_price()) + PRIOR_ORDERS
    )
    coefficients = examples.groupBy("product_type").agg(
        avg(log_days).alias("usual_log_days"),
        avg(_log_price()).alias("usual_log_price"),
        slope.alias("slope"),
    )
    run.replace(TYPE_COEFFICIENTS, coefficients)
    effect = F.sum(log_days - col("on_line")) / (count("*") + PRIOR_ORDERS)
    run.replace(
        CRAFTSMAN_EFFECTS,
        _with_linear_prediction(examples, run, train_stats)
        .groupBy("craftsman_id")
        .agg(effect.alias("pace")),
    )
    return train_stats


def with_predicted_days(
    orders: DataFrame, model: Tables, train_stats: Report
) -> DataFrame:
    """Add ``predicted_days``, falling back to the average for an unknown product type, price or craftsman."""
    with_effects = _with_linear_prediction(orders, model, train_stats).join(
        model[CRAFTSMAN_EFFECTS], "craftsman_id", "left"
    )
    predicted_days = expm1(col("on_line") + zeroifnull("pace"))
    return with_effects.select(
        *orders.columns, greatest(predicted_days, lit(0.0)).alias("predicted_days")
    )


def _with_linear_prediction(
    orders: DataFrame, model: Tables, train_stats: Report
) -> DataFrame:
    intercept = coalesce("usual_log_days", lit(train_stats["mean_log_days"]))
    price_term = zeroifnull(col("slope") * (_log_price() - col("usual_log_price")))
    return orders.join(model[TYPE_COEFFICIENTS], "product_type", "left").withColumn(
        "on_line", intercept + price_term
    )


def _log_price() -> Column:
    price = col("product_price")
    return when(price > 0, log(price))
