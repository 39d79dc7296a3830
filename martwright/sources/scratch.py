"""Intermediate results, materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage, and gives the optimizer
accurate size statistics, so it is broadcast only when it is actually small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.sources.files import HadoopFileSystem

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "owner of scratch folders", default=None
)


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Lazy results that read from them become unusable."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nobody uses yet, below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/martwright-{label}-{uuid4().hex}"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's codec, defaulting to Zstandard, which compresses names and addresses better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_parquet(
    rows: DataFrame,
    folder: str,
    metrics: Mapping[str, Column],
    split_by: str | None = None,
    codec: str | None = None,
) -> dict[str, Any]:
    """Write ``rows`` to a new folder and return the aggregate ``metrics``, computed in the same pass.

    Metrics are observed in the write stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    # The folder is not exposed to readers until it is complete, so it needs no _SUCCESS marker.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(
        folder, mode="errorifexists", partitionBy=split_by, compression=codec
    )
    return observation.get if metrics else {}


class ScratchSpace:
    """A private folder for intermediate tables.

    As a context manager it deletes the folder on exit. If a job's lazy result still reads
    from the folder, omit ``with`` and leave cleanup to :func:`discarding_scratch`
    or to the checkpoint folder's retention policy.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self._spark = spark
        self._codec = codec
        self._folder = new_scratch_path(spark, "scratch")
        if stack := _cleanup_stack.get():
            stack.callback(self.discard)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        HadoopFileSystem(self._spark, self._folder).remove(self._folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` so they can be reused without recomputation."""
        return self.keep_and_measure(rows)[0]

    def keep_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`keep`, but also compute aggregate ``metrics`` over all rows in the same pass."""
        folder = f"{self._folder}/{uuid4().hex}"
        metric_values = write_parquet(rows, folder, metrics, codec=self._codec)
        return self._spark.read.schema(rows.schema).parquet(folder), metric_values
