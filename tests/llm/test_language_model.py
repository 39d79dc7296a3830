"""Tests for the Bloom filter language model, checked against a count-based reference model."""

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest

from martwright.llm.language_model import ModelConfig, score_texts, train_language_model
from martwright.llm.queries import language_model_scores
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    words,
)

END, START = " end", " start"


def expected_baseline_scores(rows, train_texts):
    counts = Counter(token for text in train_texts for token in [*words(text), END])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words(text), END]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            log10((count + 0.5) / smoothed_total) for count in token_counts
        )


def expected_scores(rows, train_texts, config):
    """Yield reference scores from quantised n-gram counts, without Bloom filter false positives."""

    def to_ngrams(text):
        tokens = [START] * (config.order - 1) + words(text) + [END]
        return [
            tuple(tokens[start : start + config.order])
            for start in range(len(tokens) - config.order + 1)
        ]

    exact_counts = Counter(
        ngram[offset:]
        for text in train_texts
        for ngram in to_ngrams(text)
        for offset in range(config.order)
    )
    unigram_counts = [count for ngram, count in exact_counts.items() if len(ngram) == 1]
    lower_bounds = config.level_floors()
    levels = np.searchsorted(lower_bounds, list(exact_counts.values()), side="right")
    quantised_counts = dict(
        zip(exact_counts, (lower_bounds[levels - 1] + lower_bounds[levels] - 1) / 2)
    )
    for doc_id, text in rows:
        score = 0.0
        context_counts = [len(train_texts)] * config.order
        for ngram in to_ngrams(text):
            counts = [min(quantised_counts.get(ngram[-1:], 0), sum(unigram_counts))]
            probability = (counts[0] + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
            for length, context_count in enumerate(context_counts[:-1], 2):
                counts.append(
                    min(
                        quantised_counts.get(ngram[-length:], 0),
                        context_count,
                        counts[-1],
                    )
                )
                weight = config.prior + config.backoff * context_count
                probability = (counts[-1] + weight * probability) / (
                    context_count + weight
                )
            score = score + log10(probability)
            context_counts = counts
        yield doc_id, score


def generate_sentences(rng, phrases, count):
    return [" ".join(rng.choices(phrases, k=rng.randint(3, 30))) for _ in range(count)]


def test_sample_baseline_scores_match_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    train_docs = {
        doc_id: text for doc_id, text in rows if crc32(str(doc_id).encode()) % 5 != 1
    }
    result = language_model_scores(spark, sample_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in result]
    assert_same_rows(actual, expected_baseline_scores(rows, train_docs.values()))
    assert {row.doc_id for row in result if not row.held_out} == set(train_docs)
    assert {row.train_tokens for row in result} == {
        sum(row.n_tokens for row in result if not row.held_out)
    }


def test_large_bloom_filter_scores_match_quantised_reference(spark, either_size):
    rng = Random(1)
    config = ModelConfig(order=3, entry_bits=400, hashes=8)
    texts = EDGE_CASE_TEXTS + generate_sentences(
        rng, [generate_text(rng, 3) for _ in range(20)], 60
    )
    rows = [*enumerate(texts), (3, "one"), (None, "never seen")]
    train_texts = texts[:40]
    scored = score_texts(
        make_documents(spark, rows),
        train_language_model(make_documents(spark, enumerate(train_texts)), config),
    )
    scored = scored.collect()
    assert_same_rows(
        [(row.doc_id, row.score) for row in scored],
        expected_scores(rows, train_texts, config),
    )
    assert_same_rows(
        [row[:-1] for row in scored], expected_baseline_scores(rows, train_texts)
    )


def test_held_out_texts_outscore_shuffled_texts_and_false_positive_error_is_small(
    spark,
):
    rng = Random(2)
    texts = generate_sentences(rng, [generate_text(rng, 4) for _ in range(300)], 2020)
    shuffled_texts = [
        " ".join(rng.sample(words(text), len(words(text)))) for text in texts[:20]
    ]
    rows = list(enumerate(texts[:20] + shuffled_texts))
    model = train_language_model(make_documents(spark, enumerate(texts[20:])))
    scored = sorted(score_texts(make_documents(spark, rows), model).collect())

    assert all(
        original.score > max(original.base_score, shuffled.score)
        for original, shuffled in zip(scored, scored[20:])
    )
    expected = sum(
        score for _, score in expected_scores(rows, texts[20:], ModelConfig())
    )
    assert sum(row.score for row in scored) == pytest.approx(expected, rel=0.01)


def test_handles_empty_training_or_scoring_input(spark, either_size):
    empty_df = make_documents(spark, [])
    model = train_language_model(empty_df)
    assert score_texts(empty_df, model).collect() == []
    assert_same_rows(
        score_texts(make_documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
