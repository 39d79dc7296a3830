"""Tests for rule-based clause scoring and the trained model on held-out labels. All abusive text is synthetic."""

from random import Random

import pytest

from martwright.llm.queries import toxicity_scores
from martwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
)

SEVERITIES = {
    "What a stupid idea": 1.0,
    "You are an idiot.": 3.0,
    "You are not an idiot.": 0.3,
    "That is not so. You are an idiot.": 3.0,
    "I am not rude but you are an idiot": 3.0,
    "They said you are an idiot.": 0.6,
    'The sign read "Go. You idiot." in red': 0.6,
    'An open " quote\nYou idiot': 3.0,
    "I will kill you": 4.0,
    "I won’t hurt you": 0.1,
    "I will kill the process. You can wait.": 0.0,
    "Will you kill the process?": 0.0,
    "Ich werde dich töten": 4.0,
    "Ich werde dich nicht töten": 0.4,
    "Je vais te tuer": 4.0,
    "Je vais tuer le temps": 0.0,
    "Te voy a matar": 4.0,
    "No te voy a matar": 0.4,
    "I said you are an idiot": 3.0,
    "They claimed I said you are an idiot": 0.6,
    "You moron! I will hurt you!": 7.0,
}


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_clause_severity_accounts_for_target_negation_and_reported_speech(spark):
    scored = sorted(
        score_toxicity(
            make_documents(spark, enumerate(SEVERITIES)), ToxicityModel()
        ).collect()
    )
    assert [row.severity for row in scored] == pytest.approx(list(SEVERITIES.values()))
    assert [row.score >= 0.5 for row in scored] == [
        severity >= 3 for severity in SEVERITIES.values()
    ]
    assert (scored[-1].n_clauses, scored[-1].worst_clause) == (2, "i will hurt you")


def test_held_out_f1_score_meets_threshold(spark, larger_sample_dir):
    labels = dict(read_sample_rows(larger_sample_dir, "labels", ("doc_id", "toxic")))
    scored = toxicity_scores(spark, larger_sample_dir).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out)
    assert (
        2 * true_positives / sum(row.predicted + labels[row.doc_id] for row in held_out)
        >= 0.8
    )


def test_learns_new_insults_without_overfitting_to_duplicated_text(spark):
    rng = Random(1)
    neutral_words = generate_text(rng, 200).split()
    texts = [
        " ".join(rng.choices(neutral_words, k=40)) + " zorp" * 2 * (n % 5 == 0)
        for n in range(300)
    ]
    texts += ["a quaint zorp of a zorp"] * 40
    labels = [(n, int("zorp" in text)) for n, text in enumerate(texts)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        make_documents(spark, [*enumerate(texts), (999, None)]),
        make_labels(spark, labels),
    )
    assert list(model.insults) == ["zorp"]

    scored_df = score_toxicity(
        make_documents(
            spark, [(1, f"{texts[1]} zorp, ZORP"), (2, f"{texts[1]} quaint quaint")]
        ),
        model,
    )
    assert_same_rows(
        scored_df.selectExpr("doc_id", "score >= 0.5"), [(1, True), (2, False)]
    )


def test_insufficient_labels_leave_model_untrained_and_edge_cases_get_same_low_score(
    spark,
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    for labels in ([], [(3, 1)], [(0, 1), (1, 0)]):
        model = train_toxicity_model(
            make_documents(spark, rows), make_labels(spark, labels)
        )
        assert not model.insults
    scores = [
        row.score
        for row in score_toxicity(make_documents(spark, rows), model).collect()
    ]
    assert len(scores) == len(rows) and len(set(scores)) == 1 and 0 < scores[0] < 0.5
    assert score_toxicity(make_documents(spark, []), model).collect() == []
