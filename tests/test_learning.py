"""Tests that evaluate the ML models on held-out data."""

from collections import Counter
from datetime import date, datetime
from itertools import islice
from math import log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright import jobs
from martwright.learning import product_types
from martwright.learning.product_types import with_predicted_type
from martwright.learning.segments import SEGMENT_CENTRES
from martwright.model import D_PRODUCT, F_ORDER
from martwright.sources.tables import Tables
from tests.building import make_row, write_tables
from tests.comparing import assert_same_rows, run_sql


def test_product_type_accuracy_meets_threshold_and_saved_model_reproduces_predictions(
    spark, larger_sample_dir, output_dir
):
    result = jobs.product_type_imputation(spark, larger_sample_dir, output_dir)
    labelled = result.dropna().toPandas()
    report = Tables(spark, output_dir).report
    assert (labelled.actual_type == labelled.predicted_type).mean() == pytest.approx(
        report["accuracy"]
    )
    assert report["accuracy"] >= 0.7

    unlabelled_df = (
        Tables(spark, larger_sample_dir)[D_PRODUCT]
        .drop("product_type")
        .join(result, "product_id", "left_semi")
    )
    rescored_df = with_predicted_type(unlabelled_df, Tables(spark, output_dir))
    assert_same_rows(
        rescored_df.select("product_id", "predicted_type"), result.drop("actual_type")
    )


def test_classifier_supports_five_hundred_types(spark, tmp_path):
    products = [
        make_row(
            product_id=n,
            product_name=f"Jug model{n % 500}",
            product_type=f"type {n % 500}",
            load_dttm=load_time,
        )
        for n, load_time in enumerate(
            [datetime(2023, 1, 1)] * 1200 + [datetime(2024, 6, 1)] * 500
        )
    ]
    result = jobs.product_type_imputation(
        spark, write_tables(tmp_path, {D_PRODUCT: products})
    )
    assert result.where("actual_type = predicted_type").count() == 500


def train_and_predict_types(spark, warehouse_dir, examples, names):
    """Train on (type, name) pairs and predict types for ``names``. Only training rows are in the first price bucket."""
    training_rows = [
        make_row(
            product_type=label,
            product_name=name,
            product_price=None,
            load_dttm=datetime(2023, 1, 1),
        )
        for label, name in examples
    ]
    products = [
        product | {"product_id": n, "product_description": None}
        for n, product in enumerate(
            training_rows + [make_row(product_name=name) for name in names]
        )
    ]
    result = jobs.product_type_imputation(
        spark, write_tables(warehouse_dir, {D_PRODUCT: products})
    )
    return [
        product.predicted_type for product in result.orderBy("product_id").collect()
    ]


def predict_type_brute_force(examples, name):
    counts = Counter(
        (label, word) for label, text in examples for word in {*text.split(), "price0"}
    )
    class_counts = Counter(label for label, _ in examples)
    word_totals = Counter(label for label, _ in counts.elements())
    vocabulary = {word for _, word in counts}
    smoothing = product_types.SMOOTHING

    def score(label):
        total = word_totals[label] + smoothing * len(vocabulary)
        likelihoods = [
            (counts[label, word] + smoothing) / total
            for word in vocabulary.intersection(name.split())
        ]
        return round(log(class_counts[label]) + sum(map(log, likelihoods)), 9)

    return max(sorted(class_counts), key=score)


def test_can_predict_type_that_is_not_top_ranked_for_any_word(spark, tmp_path):
    examples = (
        [("cups", "blue")] * 4 + [("pots", "clay")] * 4 + [("vases", "blue clay")] * 3
    )
    assert train_and_predict_types(spark, tmp_path, examples, ["blue clay"]) == [
        "vases"
    ]


def test_can_predict_type_with_no_matching_words(spark, tmp_path):
    examples = [("cups", "")] * 40 + [
        ("pots", " ".join(f"word{n}" for n in range(100)))
    ]
    assert (
        train_and_predict_types(spark, tmp_path, examples, ["word7"])
        == [predict_type_brute_force(examples, "word7")]
        == ["cups"]
    )


def test_predictions_match_brute_force_when_types_share_vocabulary(spark, tmp_path):
    rng = Random(1)
    words = [f"word{n}" for n in range(40)]

    def generate_name():
        return " ".join(
            rng.choices(words, [1 / n for n in range(1, 41)], k=rng.randint(1, 12))
        )

    examples = [
        (f"type {n}", generate_name())
        for n in range(30)
        for _ in range(1 + 60 // (n + 1))
    ]
    examples += [
        (f"twin of {label}", text) for label, text in examples if label == "type 2"
    ]
    names = [*(generate_name() for _ in range(300)), "", "unheard"]
    assert train_and_predict_types(spark, tmp_path, examples, names) == [
        predict_type_brute_force(examples, name) for name in names
    ]


def test_word_shared_by_all_types_does_not_cause_cartesian_product(
    spark, tmp_path, monkeypatch
):
    candidate_counts = []
    original_scored = product_types._scored

    def count_and_score(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_scored(candidates, *args)

    monkeypatch.setattr(product_types, "_scored", count_and_score)
    examples = {f"type {n}": f"jug model{n}" for n in range(200)}
    assert train_and_predict_types(
        spark, tmp_path, examples.items(), examples.values()
    ) == list(examples)
    assert sum(candidate_counts) <= 4 * len(examples)


def test_forecast_mae_is_at_least_25_percent_below_median_baseline(
    spark, larger_sample_dir, output_dir
):
    result = jobs.completion_time_forecast(
        spark, larger_sample_dir, output_dir
    ).toPandas()
    training_median_sql = """
    SELECT median(order_completion_date - order_created_date) FROM f_order SEMI JOIN d_product USING (product_id)
    WHERE order_status = 'done' AND order_completion_date BETWEEN order_created_date AND DATE '2024-06-30'"""
    mae = (result.actual_days - result.predicted_days).abs().mean()
    baseline_mae = (
        (
            result.actual_days
            - run_sql(larger_sample_dir, training_median_sql).fetchall()[0][0]
        )
        .abs()
        .mean()
    )

    assert mae <= 0.75 * baseline_mae
    assert np.isfinite(result.predicted_days).all() and result.predicted_days.min() >= 0
    report = Tables(spark, output_dir).report
    assert (report["error"], report["baseline_error"]) == pytest.approx(
        (mae, baseline_mae)
    )


def test_propensity_auc_meets_threshold_without_future_data_leakage(
    spark, larger_sample_dir, tmp_path, output_dir
):
    result = (
        jobs.repeat_purchase_propensity(spark, larger_sample_dir, output_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    positives, negatives = (
        result.propensity[result.ordered_again == outcome].to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert auc >= 0.8
    assert Tables(spark, output_dir).report["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )

    before_cutoff = [("order_created_date", "<", date(2024, 6, 1))]
    past_orders = pq.read_table(
        f"{larger_sample_dir}/f_order.parquet", filters=before_cutoff
    )
    past_only_df = jobs.repeat_purchase_propensity(
        spark, write_tables(tmp_path, {F_ORDER: past_orders.to_pylist()})
    )
    assert np.allclose(
        past_only_df.orderBy("customer_id").toPandas().propensity,
        result.propensity,
        rtol=0,
        atol=1e-9,
    )


def test_segments_have_low_inertia_and_customers_are_assigned_to_nearest_centroid(
    spark, larger_sample_dir, output_dir
):
    result = jobs.customer_segments(spark, larger_sample_dir, output_dir).toPandas()
    log_rfm = np.log1p(
        result[["recency_days", "count_order", "customer_money"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(points)), result.segment].sum()
        <= 0.4 * (points**2).sum()
    )
    saved_segments = (
        Tables(spark, output_dir)[SEGMENT_CENTRES].orderBy("segment").collect()
    )
    assert np.allclose([segment.centre for segment in saved_segments], centroids)


def test_recommendations_exclude_past_craftsmen_and_beat_popularity_baseline(
    spark, larger_sample_dir, output_dir
):
    result = (
        jobs.craftsman_recommendations(spark, larger_sample_dir, output_dir)
        .orderBy("place")
        .toPandas()
    )
    pairs_sql = "SELECT DISTINCT customer_id, craftsman_id FROM f_order WHERE order_created_date {} DATE '2024-07-01'"
    train_pairs, test_pairs = (
        set(run_sql(larger_sample_dir, pairs_sql.format(op)).fetchall())
        for op in ("<", ">=")
    )
    buyer_counts = Counter(craftsman for _, craftsman in train_pairs)
    ranking = sorted(
        buyer_counts, key=lambda craftsman: (-buyer_counts[craftsman], craftsman)
    )
    baseline = {
        (customer, craftsman)
        for customer in set(result.customer_id)
        for craftsman in islice(
            (
                craftsman
                for craftsman in ranking
                if (customer, craftsman) not in train_pairs
            ),
            5,
        )
    }
    recommended = set(zip(result.customer_id, result.craftsman_id, strict=True))
    hits, baseline_hits = (
        len({customer for customer, _ in pairs & test_pairs})
        for pairs in (recommended, baseline)
    )

    assert len(recommended) == len(result) and not recommended & train_pairs
    assert (result.groupby("customer_id").score.diff().dropna() <= 0).all()
    assert hits > baseline_hits
    report = Tables(spark, output_dir).report
    assert (report["hits"], report["baseline_hits"]) == (hits, baseline_hits)
