"""File stream sources and exactly-once micro-batch writes to the output folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.model import Table
from martwright.operators.joins import union_all
from martwright.sources.columns import fail_on_missing_columns, build_sentinel_schema
from martwright.sources.runs import Run
from martwright.sources.scratch import new_scratch_path
from martwright.sources.tables import Report, Tables

# Maximum input size per table per micro-batch. A batch always reads at least one file.
BATCH_BYTES = 256 * 2**30

# Store streaming state on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(inputs: Tables, table: Table, batch_bytes: int) -> DataFrame:
    """Read the file or folder ``<table>.parquet`` as a stream. A file missing a declared column fails its batch.

    An empty folder yields an empty stream. Missing tables are rejected, as are manifest-managed tables in
    an output folder, because rewrites move their rows between files.
    """
    if inputs.paths(table) != [f"{inputs.root}/{table.name}.parquet"]:
        raise ValueError(
            f"{table.name} in {inputs.root} is kept by a manifest, which a stream cannot follow"
        )
    reader = inputs.spark.readStream.schema(build_sentinel_schema(table)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default Spark ignores files more than a week older than the latest file. The braces make
    # the path a glob pattern, which unlike a plain path can also refer to a single file.
    return fail_on_missing_columns(
        reader.option("maxFileAge", "36500d").parquet(
            f"{inputs.root}/{{{table.name}.parquet}}"
        ),
        table,
    )


def read_multiplexed_stream(
    inputs: Tables, tables: Iterable[Table], batch_bytes: int
) -> DataFrame:
    """Union several tables into one stream, so that a single batch and run processes new data for all of them."""
    return union_all(
        read_table_stream(inputs, table, batch_bytes).withColumn(
            "origin", lit(table.name)
        )
        for table in tables
    )


def extract_table_rows(batch: DataFrame, table: Table) -> DataFrame:
    """Return one table's rows from a batch of :func:`read_multiplexed_stream`."""
    return batch.filter(col("origin") == table.name).select(*table.columns)


def consume_stream(
    stream: DataFrame,
    name: str,
    output_dir: str | None,
    init_tables: Callable[[Run], None],
    process_batch: Callable[[Run, DataFrame], Report],
    output_mode: str = "append",
) -> Tables:
    """Run the stream until all available data is processed, and return the output folder's tables.

    Each batch is a separate run, named after the checkpoint's query id and the batch id. Its writes
    are therefore atomic, and a batch that is replayed after a failure is not applied twice.

    :param init_tables: creates or shallow-clones the tables missing from the output folder.
    :param process_batch: writes one batch.
    """
    spark = stream.sparkSession
    root = output_dir or new_scratch_path(spark, "output")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with Run(spark, root, f"{name} {query_id} batch {batch_id}") as run:
            if run.published:
                # A stateful stream only commits its state if the batch is consumed.
                batch.write.format("noop").mode("append").save()
            else:
                init_tables(run)
                run.publish(process_batch(run, batch))

    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with _apply_default_settings(spark, _STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{root}/_streams/{name}")
    query.awaitTermination()

    # If no data has ever arrived, return the tables in their initial state.
    output_tables = Run(spark, root)
    init_tables(output_tables)
    return output_tables


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A stream copies its settings at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
