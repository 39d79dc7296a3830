"""Queries that run each operator with production settings on Parquet tables and return one row per document.

The corpus directory contains ``documents.parquet`` and, where needed, ``labels.parquet``, ``benchmark.parquet`` or
``pages.parquet``.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from martwright.llm.bpe import Vocabulary, encode_and_decode, read_vocabulary
from martwright.llm.columns import text_or_empty
from martwright.llm.decontamination import flag_contaminated
from martwright.llm.jaccard import jaccard_components
from martwright.llm.language_model import score_texts, train_language_model
from martwright.llm.line_runs import delete_repeated_runs
from martwright.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from martwright.llm.personal_patterns import BASE_KINDS
from martwright.llm.quality import apply_quality_rules
from martwright.llm.sharding import shuffle_into_shards
from martwright.llm.toxicity import score_toxicity, train_toxicity_model
from martwright.llm.warc import read_records, write_archive
from martwright.sources.scratch import ScratchSpace, new_scratch_path

SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
CAPTURE_TIME = datetime(2025, 1, 1)


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five deterministic folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def near_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return jaccard_components(read_table(spark, corpus_dir)).drop("n_rows")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 80% of the corpus."""
    docs = read_table(spark, corpus_dir)
    held_out = in_fold(1)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with the underlying metrics."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(read_table(spark, corpus_dir))
    return results.select(
        "doc_id",
        *metric_names,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "depleted",
    )


def archive_round_trip(
    spark: SparkSession, corpus_dir: str, captured_at: datetime = CAPTURE_TIME
) -> DataFrame:
    """Write all pages to WARC and read back the record metadata. Revisits report the referenced response's size."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, corpus_dir, "pages"), archive_dir, captured_at)
    records = read_records(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    records = ScratchSpace(spark).keep(records.select(*columns))
    responses = records.filter("record_type = 'response'")
    sizes = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload_bytes"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    return responses.unionByName(
        revisits.join(sizes, ["refers_to", "payload_digest"], "left")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar-based model trained on the labels of 80% of the corpus."""
    docs = read_table(spark, corpus_dir)
    held_out = in_fold(0)
    model = train_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def shard_assignment(
    spark: SparkSession, corpus_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text after the shuffle.

    ``law`` records that shards are balanced by row count. Assignments are not stable when shards are added, so
    ``grown_shard`` is null.
    """
    shuffled = shuffle_into_shards(
        read_table(spark, corpus_dir).select("doc_id", "text"), n_shards
    )
    return shuffled.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the benchmark items that each document contains."""
    flagged = flag_contaminated(
        read_table(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "containment", "item_ids")


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and the decoded text."""
    vocabulary = load_default_vocabulary(spark, tokenizer_dir)
    decoded = encode_and_decode(read_table(spark, corpus_dir), vocabulary)
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove line runs that occur earlier in the corpus from each document's text, and report the deletions."""
    return delete_repeated_runs(read_table(spark, corpus_dir).select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's personal data spans, with per-kind counts and a checksum of the pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, corpus_dir)
    findings = find_personal_data(docs, train_tagger(label_by_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    checksum = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_matches, BASE_KINDS),
        checksum,
        format_spans("spans").alias("spans"),
    )
