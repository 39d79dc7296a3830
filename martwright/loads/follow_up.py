"""Track rows quarantined by the null check across deliveries, until their source resends the complete order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from martwright.functions.text import row_hash
from martwright.loads.delivery import open_delivery
from martwright.model import CONFORMED_COLUMNS, QUARANTINE, SOURCE_TABLES, Table
from martwright.operators.joins import skew_safe_semi_join, lookup, union_all
from martwright.plans.conform import (
    SOURCES,
    failing_rows,
    fails_null_check,
    read_rows_by_source,
)
from martwright.sources.runs import SideOutput, Run
from martwright.sources.tables import Report

_FOLLOW_UP_COLUMNS = {
    "source": "string",
    **QUARANTINE.columns,
    "first_delivery": "int",
    "settled_by": "int",
}
OUTSTANDING_ROWS = Table("outstanding_rows", _FOLLOW_UP_COLUMNS, dated_by="source")
SETTLED_ROWS = Table("settled_rows", _FOLLOW_UP_COLUMNS)


def follow_up_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery: int = 1,
    bundle: str | None = None,
) -> DataFrame:
    """Add a delivery's invalid rows to the outstanding rows, and resolve those for which it has a complete order.

    Deliveries are numbered and must be processed in sequence. The outstanding rows are partitioned by source.
    Returns every row ever quarantined, with its ``first_delivery`` and the delivery that resolved it (``settled_by``).
    """
    inputs = open_delivery(spark, input_dir, bundle=bundle)
    with Run(
        spark,
        output_dir,
        f"follow-up {delivery} of delivery {inputs.stamp(*SOURCE_TABLES)}",
    ) as run:
        published = run.published or run.publish(
            _follow_up(run, read_rows_by_source(inputs), delivery)
        )
    return published[OUTSTANDING_ROWS].unionByName(published[SETTLED_ROWS])


def _follow_up(run: Run, incoming: DataFrame, delivery: int) -> Report:
    run.create_missing(OUTSTANDING_ROWS, SETTLED_ROWS)
    fingerprint = row_hash(["source", *CONFORMED_COLUMNS]).alias("fingerprint")
    order_key = ["source", "order_id"]
    known_fingerprints = union_all(
        run[table].select(fingerprint) for table in (OUTSTANDING_ROWS, SETTLED_ROWS)
    )
    new_invalid = (
        failing_rows(incoming)
        .distinct()
        .select("*", fingerprint)
        .join(known_fingerprints, "fingerprint", "left_anti")
    )
    pending = run.scratch.keep(
        union_all(
            [
                run[OUTSTANDING_ROWS],
                new_invalid.withColumn("first_delivery", lit(delivery)),
            ]
        )
    )

    resolved_keys = skew_safe_semi_join(
        incoming.filter(~fails_null_check()).select(order_key), pending, order_key
    ).distinct()
    reconciled = lookup(
        pending.drop("settled_by"),
        resolved_keys.withColumn("settled_by", lit(delivery)),
        order_key,
    )
    is_settled = isnotnull("settled_by")
    counts = {
        f"{source.name}_{state}": count_if((col("source") == source.name) & condition)
        for source in SOURCES
        for state, condition in (("settled", is_settled), ("outstanding", ~is_settled))
    }
    return run.replace(
        OUTSTANDING_ROWS,
        reconciled.select(*_FOLLOW_UP_COLUMNS),
        SideOutput(SETTLED_ROWS, is_settled),
        **counts,
    )
