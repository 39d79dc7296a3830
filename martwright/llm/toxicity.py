"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps words to classes, which :mod:`martwright.llm.abuse_grammar` uses to detect and weight insults and threats.
A text's *severity* is the total weight of its matched clauses. The score is a logistic function of severity and its
density. Training on labelled data adds insults to the lexicon and fits the grammar weights and logistic coefficients.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    left,
    lit,
    log,
    zeroifnull,
)

from martwright.llm.abuse_grammar import (
    DEFAULT_WEIGHTS,
    SEED_WORDS,
    TRIGGERS,
    Symbol,
    abuse_grammar,
)
from martwright.llm.arrays import BoundedCache, text_chunks, utf8_texts
from martwright.llm.sizing import bounded_sample, workspace
from martwright.sources.scratch import ScratchSpace

MAX_LABELLED = 200_000
MAX_INSULTS = 50_000

_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?;\n"“”„«»]""")
_STEM_LENGTHS = range(4, 10)
# Minimum fraction of the documents containing a word that must be toxic for it to qualify as an insult.
_MIN_PURITY = 0.6
# Smoothing term added to the word count when computing density, so that one word cannot dominate a very short text.
_PADDING_WORDS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scoring parameters. The default, untrained model uses only the grammar's seed words.

    :param insults: learned words and stems (ending in ``*``), each with a weight of at most 1.
    :param weights: the values of the grammar's named weights.
    :param coefficients: the intercept and the coefficients for log severity and log density.
    """

    insults: dict[str, float] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    coefficients: tuple[float, float, float] = (-4.0, 1.0, 1.5)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``docs_df`` using only its text, regardless of its id.

    Returns ``doc_id``, ``score`` (0 to 1), ``severity``, ``n_clauses`` (the matched clause count) and ``worst_clause``
    (the tokens of the highest-weighted clause, taking the first on ties). All texts without a match, including null
    and empty texts, get the same low score.
    """
    insults_broadcast = docs_df.sparkSession.sparkContext.broadcast(model.insults)
    grammar = abuse_grammar()
    coefficients = model.coefficients
    path_weights = [
        math.prod(model.weights[name] for name in path) for path in grammar.paths
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(insults_broadcast.value, grammar.arcs)
        for ids, texts in text_chunks(batches):
            word_counts = []
            severities = []
            clause_counts = []
            worst_clauses = []
            for num_words, clauses in map(matcher.read, texts):
                clause_weights = [
                    sum(path_weights[path] * weight for path, weight in clause.matches)
                    for clause in clauses
                ]
                word_counts.append(num_words)
                severities.append(float(sum(clause_weights)))
                clause_counts.append(len(clauses))
                worst_clauses.append(
                    " ".join(clauses[np.argmax(clause_weights)].tokens)
                    if clauses
                    else None
                )
            scores = _logistic(
                _features(np.array(severities), np.array(word_counts)) @ coefficients
            )
            columns = [
                ids,
                scores,
                severities,
                clause_counts,
                pa.array(worst_clauses, pa.string()),
            ]
            yield pa.record_batch(
                columns,
                names=["doc_id", "score", "severity", "n_clauses", "worst_clause"],
            )

    output_schema = "doc_id long, score double, severity double, n_clauses long, worst_clause string"
    return utf8_texts(docs_df).mapInArrow(score_batches, output_schema)


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_insults: int = MAX_INSULTS,
) -> ToxicityModel:
    """Train a model on the documents labelled in ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Returns the untrained
    model unless both classes are present.

    :param max_labelled: the maximum number of labelled documents to train on, sampled by id hash.
    :param max_insults: the maximum number of words and stems in the model. Those with the strongest evidence are kept.
    """
    labels_df = (
        labels_df.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    with workspace(docs_df.sparkSession) as scratch:
        sample_df = bounded_sample(labels_df, max_labelled, scratch)
        examples_df, metrics = scratch.keep_and_measure(
            utf8_texts(docs_df).join(sample_df, "doc_id"), kinds=collect_set("toxic")
        )
        if len(metrics["kinds"]) < 2:
            return ToxicityModel()
        model = ToxicityModel(_learn_insults(examples_df, max_insults, scratch))
        return _calibrate_model(
            model, _path_counts(examples_df, model).distinct().toArrow()
        )


class _Clause(NamedTuple):
    """A matched clause. Each entry in ``matches`` is a grammar path index and the weight of the match's final word."""

    tokens: list[str]
    matches: list[tuple[int, float]]


class _Matcher:
    def __init__(
        self, insults: dict[str, float], arcs: list[dict[int, tuple[int, int | None]]]
    ):
        self._insults, self._arcs = insults, arcs
        self._seeds = {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self._seeds["\n"] = Symbol.LINE_END
        self._symbols = BoundedCache(self._symbol)

    def read(self, text: bytes) -> tuple[int, list[_Clause]]:
        """Return the text's word count and matched clauses."""
        tokens = _tokenize(text + b"\n")
        symbols = bytes(map(self._symbols.__getitem__, tokens))
        delimiters = (Symbol.CLAUSE_END.value, Symbol.LINE_END.value)
        clauses = []
        matches = []
        state = 0
        clause_start = 0
        if any(trigger in symbols for trigger in TRIGGERS):
            for position, symbol in enumerate(symbols):
                state, path = self._arcs[state][symbol]
                if path is not None:
                    matches.append((path, self._learnt_weight(tokens[position]) or 1.0))
                elif symbol in delimiters:
                    if matches:
                        clauses.append(_Clause(tokens[clause_start:position], matches))
                    matches, clause_start = [], position + 1
        return len(symbols) - sum(map(symbols.count, delimiters)), clauses

    def _symbol(self, token: str) -> int:
        return int(
            self._seeds.get(token)
            or (Symbol.INSULT if self._learnt_weight(token) else Symbol.WORD)
        )

    def _learnt_weight(self, token: str) -> float | None:
        """Return the token's learned weight, falling back to its longest known stem."""
        lookup_keys = [
            token,
            *(f"{token[:length]}*" for length in reversed(_STEM_LENGTHS)),
        ]
        return next(filter(None, map(self._insults.get, lookup_keys)), None)


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(
        text.decode(errors="replace").lower().replace("’", "'")
    )


def _learn_insults(
    examples_df: DataFrame, max_insults: int, scratch: ScratchSpace
) -> dict[str, float]:
    """Find words significantly associated with toxic documents, then apply the same test to the other words' stems.

    A word's ``support`` is the number of distinct tokens that directly precede its first occurrence in toxic documents.
    This keeps duplicates of one document from making all of its words look toxic.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic_contexts, clean_counts = set(), Counter()
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                tokens = _tokenize(text.as_py())
                if is_toxic:
                    toxic_contexts.update(
                        dict(zip(tokens[::-1], [*tokens[-2::-1], ""])).items()
                    )
                else:
                    clean_counts.update(set(tokens))
            yield pa.record_batch(
                {
                    "entry": pa.array(
                        [word for word, _ in toxic_contexts] + list(clean_counts),
                        pa.string(),
                    ),
                    "follows": pa.array(
                        [previous for _, previous in toxic_contexts]
                        + [None] * len(clean_counts),
                        pa.string(),
                    ),
                    "clean": pa.array(
                        [0] * len(toxic_contexts) + list(clean_counts.values()),
                        pa.int64(),
                    ),
                }
            )

    word_stats = examples_df.mapInArrow(
        count_words, "entry string, follows string, clean long"
    ).groupBy("entry")
    word_stats = word_stats.agg(
        count_distinct("follows").alias("support"), F.sum("clean").alias("clean")
    )
    word_stats, totals = scratch.keep_and_measure(
        word_stats, words=count("*"), support=F.sum("support"), clean=F.sum("clean")
    )
    if not (totals["support"] and totals["clean"]):
        return {}
    base_rate = totals["support"] / (totals["support"] + totals["clean"])
    support = col("support")
    clean_count = col("clean")
    purity = support / (support + clean_count)
    log_likelihood_ratio = support * log(purity / base_rate) + zeroifnull(
        clean_count * log((1 - purity) / (1 - base_rate))
    )
    # Correct for multiple testing: about one word in the vocabulary would reach this likelihood ratio by chance.
    is_insult = (purity >= max(_MIN_PURITY, base_rate)) & (
        log_likelihood_ratio >= math.log(totals["words"])
    )

    stems = array(
        *(concat(left("entry", lit(length)), lit("*")) for length in _STEM_LENGTHS)
    )
    stem_stats = word_stats.filter(~is_insult).withColumn(
        "entry", explode(array_distinct(stems))
    )
    stem_stats = stem_stats.groupBy("entry").agg(
        F.sum("support").alias("support"), F.sum("clean").alias("clean")
    )
    insults_df = (
        word_stats.unionByName(stem_stats)
        .filter(is_insult)
        .orderBy(log_likelihood_ratio.desc(), "entry")
    )
    return dict(
        insults_df.limit(max_insults)
        .select("entry", support / (support + clean_count + 1))
        .collect()
    )


def _path_counts(examples_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each example's word count and weighted match count per grammar path."""
    grammar = abuse_grammar()

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(model.insults, grammar.arcs)
        for batch in batches:
            word_counts = np.zeros(len(batch))
            path_counts = np.zeros((len(batch), len(grammar.paths)))
            for row, text in enumerate(batch["text"]):
                word_counts[row], clauses = matcher.read(text.as_py())
                for path, weight in (
                    match for clause in clauses for match in clause.matches
                ):
                    path_counts[row, path] += weight
            yield batch.select(["doc_id", "toxic"]).append_column(
                "words", word_counts
            ).append_column("paths", list(path_counts))

    return examples_df.mapInArrow(
        count_matches, "doc_id long, toxic boolean, words double, paths array<double>"
    )


def _calibrate_model(
    model: ToxicityModel, examples: pa.Table, num_iterations: int = 40
) -> ToxicityModel:
    """Fit the coefficients and log weights with Gauss-Newton, using the model's current values as priors."""
    examples = examples.sort_by("doc_id")
    labels, word_counts = (examples[name].to_numpy() for name in ("toxic", "words"))
    path_counts = (
        examples["paths"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
    )
    incidence_matrix = np.array(
        [[name in path for name in model.weights] for path in abuse_grammar().paths],
        float,
    )
    prior = np.array([*model.coefficients, *np.log(list(model.weights.values()))])
    params = prior.copy()
    for _ in range(num_iterations):
        coefficients = params[:3]
        weighted_counts = path_counts * np.exp(incidence_matrix @ params[3:])
        severity = weighted_counts.sum(axis=1)
        features = _features(severity, word_counts)
        severity_gradient = coefficients[1] / (1 + severity) + coefficients[2] / (
            (word_counts + _PADDING_WORDS) / 100 + severity
        )
        jacobian = np.hstack(
            [
                features,
                severity_gradient[:, None] * (weighted_counts @ incidence_matrix),
            ]
        )
        probabilities = _logistic(features @ coefficients)
        hessian = (
            jacobian.T * probabilities * (1 - probabilities)
        ) @ jacobian + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, jacobian.T @ (labels - probabilities) + prior - params
        )
        params += step / max(1.0, 2 * np.abs(step).max())
    weights = dict(zip(model.weights, np.exp(params[3:]).tolist()))
    return replace(model, weights=weights, coefficients=tuple(params[:3].tolist()))


def _features(severity: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    density = 100 * severity / (word_counts + _PADDING_WORDS)
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(severity), np.log1p(density)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
