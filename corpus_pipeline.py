"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, decontamination, BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All but the last preserve the columns of ``docs``, regardless of their names, and recompute
``n_chars`` from the text. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from martwright.llm.bpe import encode_and_decode
from martwright.llm.columns import WORD
from martwright.llm.decontamination import flag_contaminated
from martwright.llm.jaccard import drop_near_copies
from martwright.llm.line_runs import delete_repeated_runs
from martwright.llm.quality import apply_quality_rules
from martwright.llm.queries import read_table, load_default_vocabulary
from martwright.sources.scratch import ScratchSpace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and drop rejected documents, including null and empty texts. Duplicates get the same result."""
    return _apply_with_isolated_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line runs, keeping the first, and drop documents left with no words. Keep null and empty inputs."""
    should_keep = (col("n_deleted_lines") == 0) | col("text").rlike(WORD)
    return _apply_with_isolated_columns(
        docs, lambda df: delete_repeated_runs(df).filter(should_keep)
    )


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Rows with no words or no id pass through."""
    return _apply_with_isolated_columns(docs, drop_near_copies)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts pass through."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_with_isolated_columns(
        docs, lambda df: flag_contaminated(df, benchmark_df).filter("NOT contaminated")
    )


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and a decoded-text checksum per row. Treat null text as empty."""
    decoded_df = encode_and_decode(docs, load_default_vocabulary(spark))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return decoded_df.select(
        "doc_id", "ids", n_tokens, sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed under ``spark.checkpoint.dir`` and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def _apply_with_isolated_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with pass-through columns temporarily renamed, so its output cannot overwrite them."""
    core_columns = ("doc_id", "text", "source", "n_chars")
    aliases = [
        name if name in core_columns else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    result_df = transform(docs.toDF(*aliases)).withColumn(
        "n_chars", length("text").cast("long")
    )
    return result_df.select(*aliases).toDF(*docs.columns)
