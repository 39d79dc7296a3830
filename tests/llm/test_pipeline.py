"""End-to-end pipeline tests on a corpus that exercises every stage."""

import os
from random import Random

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm.queries import TOKENIZER_FILE
from martwright.sources.scratch import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents,
    apply_random_edits,
    generate_text,
)


def write_corpus(spark, corpus_dir, rows, benchmark_rows):
    make_documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    make_documents(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    clean = [generate_text(rng, 80) for _ in range(10)]
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 25)
    rows = [(n, f"Back to top\n{text}") for n, text in enumerate(clean[:7])]
    rows += [
        (7, f"{passage}\n{clean[7]}"),
        (8, f"{clean[8]}\n{passage}"),
        (9, f"{clean[9]} {benchmark_text}"),
        rows[0],
    ]
    rows += [
        (10, "too short"),
        (11, None),
        (12, clean[1]),
        (13, apply_random_edits(rng, clean[2], 1)),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    ).collect()

    decode = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    ).decode
    assert sorted((row.doc_id, decode(row.ids)) for row in result) == [
        *enumerate(clean[:7]),
        rows[7],
        (8, clean[8]),
    ]


def test_each_stage_handles_edge_cases_and_preserves_input_columns(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [(None, None)])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, generate_text(Random(2), 30)),
    ]
    colliding_columns = dict.fromkeys(
        ["kept", "contaminated", "n_deleted_lines"], lit("own")
    )
    docs_df = (
        make_documents(spark, rows)
        .withColumns(colliding_columns)
        .withColumn("n_chars", lit(None).cast("long"))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = ScratchSpace(spark).keep(stage(spark, docs_df, corpus_dir))
        assert result.dtypes == docs_df.dtypes
        assert_columns_untouched(output_rows := result.collect())
        assert output_rows and all(
            row.kept == row.contaminated == row.n_deleted_lines == "own"
            for row in output_rows
        )
        assert all(
            row.n_chars == len(row.text) for row in output_rows if row.text is not None
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
