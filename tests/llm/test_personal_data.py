"""Tests for the PII patterns, LSTM-CRF and tagger. All names, addresses, numbers and secrets are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from martwright.llm.lstm_crf import (
    Network,
    viterbi_decode,
    has_span,
    initial_network,
    loss_and_gradients,
)
from martwright.llm.personal_data import (
    WINDOW_CORE,
    find_personal_data,
    label_by_patterns,
    redact_personal_data,
    predict_spans,
    train_tagger,
)
from martwright.llm.personal_patterns import find_base_spans
from martwright.llm.queries import personal_data_spans
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_documents,
    generate_text,
    read_sample_rows,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected_spans(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])[::-1]
            luhn_sum = sum(
                map(
                    int,
                    "".join(str(int(digit) << i % 2) for i, digit in enumerate(digits)),
                )
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def make_labelled_text(rng, offset):
    """Return a text and its single PII span starting at ``offset``. Only the preceding title identifies a name."""
    name = generate_text(rng, 2).title()
    phone = f"{rng.randint(100, 999)}-555-{rng.randint(1000, 9999)}"
    kind, cue, value = rng.choice([("name", "Dr.", name), ("phone", "at", phone)])
    prefix = f"{generate_text(rng, offset)} {generate_text(rng, 2).title()} {rng.randint(1, 9999)} or {cue} "
    return f"{prefix[-offset:]}{value} {generate_text(rng, 12)}", [
        (kind, offset, offset + len(value))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    rows = [make_labelled_text(rng, rng.randint(30, 90)) for _ in range(600)]
    rows += [(None, None), ("short", [None, ("name", 2, 99)])]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    return train_tagger(spark.createDataFrame(rows, schema))


def test_linear_time_search_matches_reference_regexes():
    rng = Random(1)
    parts = [
        *"a é @ . b.c - + ( 1 25 256 0001 .1.2 5550123".split(),
        " ",
        "4111 1111 1111 1111",
    ]
    for text in (
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(20_000)
    ):
        assert find_base_spans(text) == list(expected_spans(text))
    assert find_base_spans("7" * 300_000 + " " + "a" * 300_000 + " a@b.c") == [
        ("email", 600_002, 600_007)
    ]


def test_detects_base_spans_and_secrets_in_sample(spark, larger_sample_dir):
    texts = dict(read_sample_rows(larger_sample_dir))
    n_secrets = 0
    n_detected = 0
    false_positives = 0
    for row in personal_data_spans(spark, larger_sample_dir).collect():
        text = texts.pop(row.doc_id)
        base_spans = sorted(expected_spans(text), key=lambda span: span[1])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in PII_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
        for secret in re.finditer('token = "([0-9a-f]+)"', text):
            n_secrets = n_secrets + 1
            n_detected = n_detected + (
                "secret:{}:{}".format(*secret.span(1)) in row.spans
            )
        false_positives += bool(row.spans) and not re.search("[0-9@]", text)
    assert not texts and not false_positives and n_detected >= 0.9 * n_secrets > 0


def test_detects_unseen_spans_across_window_boundaries(tagger):
    rng = Random(2)
    texts, spans = zip(
        *(
            make_labelled_text(rng, offset)
            for offset in range(2 * WINDOW_CORE - 60, 2 * WINDOW_CORE + 40)
        )
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(predict_spans(list(texts), tagger), spans)
            ]
        )
        >= 0.95
    )


def test_combines_tagger_and_pattern_spans_and_finds_none_in_edge_cases(spark, tagger):
    text, (labelled_span,) = make_labelled_text(Random(3), 60)
    text += " ab@example.test"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text)]
    result = find_personal_data(make_documents(spark, rows), tagger).collect()
    actual = [(row.doc_id, tuple(map(tuple, row.spans))) for row in result]
    spans = (*labelled_span, False), ("email", len(text) - 15, len(text), True)
    assert_same_rows(
        actual, [(doc_id, spans if doc_id is None else ()) for doc_id, _ in rows]
    )


def test_redaction_masks_each_span_once_and_preserves_other_text(spark, tagger):
    text, ((kind, start, end),) = make_labelled_text(Random(3), 60)
    redacted = {
        text: f"{text[:start]}[{kind}]{text[end:]}",
        "🎁 ab@example.test, cd@example.test": "🎁 [email], [email]",
        "from root@192.0.2.1 today": "from [email] today",
    }
    rows = [*enumerate([*EDGE_CASE_TEXTS, *redacted]), (None, text), (None, text)]
    result = redact_personal_data(make_documents(spark, rows), tagger).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, redacted.get(text, text)) for doc_id, text in rows],
    )
    assert_columns_untouched(result)
    assert redact_personal_data(make_documents(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "rows", [[], list(enumerate(EDGE_CASE_TEXTS))], ids=["empty", "odd"]
)
def test_tagger_trained_on_corpus_without_pii_finds_no_spans(spark, rows):
    docs_df = make_documents(spark, rows)
    result = find_personal_data(
        docs_df, train_tagger(label_by_patterns(docs_df))
    ).collect()
    assert [row.spans for row in result] == [[]] * len(rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(
            values.astype(float)
            for values in initial_network(np.arange(5), 3, 2, 3, rng)
        )
    )
    codes = rng.integers(5, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))
    loss, gradients = loss_and_gradients(network, codes, tags)
    for name, gradient in gradients._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed_loss, _ = loss_and_gradients(
            network._replace(**{name: getattr(network, name) + delta}), codes, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    emissions = rng.normal([[2], [0], [0]], 1, (5, 3, 40))
    transitions = rng.normal(0, 1, (3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    best_paths = paths[scores.argmax(axis=0)].T
    assert (viterbi_decode(emissions, transitions) == best_paths).all()
    assert (has_span(emissions, transitions) == best_paths.any(axis=0)).all()
