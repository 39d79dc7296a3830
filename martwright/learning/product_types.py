"""Predict a product's type from its name, description and price using naive Bayes.

The model is stored as two count tables, so it scales to any number of words and types. Joining on a word shared by
all types would pair every text with every type. To avoid this, a few likely types are scored first, followed by every
type whose upper bound reaches the best score so far. The prediction is identical to scoring all types exhaustively.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
)

from martwright.functions.dates import start_of_day
from martwright.functions.text import row_hash
from martwright.model import D_PRODUCT, Table
from martwright.operators.joins import lookup, union_all
from martwright.operators.winners import most_frequent
from martwright.schedule import PRODUCT_TYPE_CUTOFF
from martwright.sources.runs import Run
from martwright.sources.scratch import ScratchSpace
from martwright.sources.tables import Report, Tables

WORD_COUNTS = Table("product_type_model_words")
TYPE_PRIORS = Table("product_type_model_types")
PREDICTED_TYPES = Table("predicted_product_types")

# Additive smoothing applied to every (word, type) count.
SMOOTHING = 0.1
# Number of top-voted types scored per text in the first pass. Affects performance only, not predictions.
NUM_INITIAL_CANDIDATES = 5

# Prevents floating-point error in an upper bound from pruning a tied type.
_SCORE_TOLERANCE = 1e-6


def product_type_imputation(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    cutoff: date = PRODUCT_TYPE_CUTOFF,
) -> DataFrame:
    """Train on labelled products loaded before ``cutoff`` and predict the type of all other products."""
    products = Tables(spark, warehouse_dir)[D_PRODUCT]
    is_training_row = isnotnull("product_type") & (
        col("load_dttm") < start_of_day(cutoff)
    )
    with Run(spark, output_dir) as run:
        train_stats = train(run, products.filter(is_training_row))
        predictions = with_predicted_type(
            products.filter(~is_training_row), run, run.scratch
        )
        results = predictions.select(
            "product_id", col("product_type").alias("actual_type"), "predicted_type"
        )
        is_correct = col("actual_type") == col("predicted_type")
        metrics = run.replace(
            PREDICTED_TYPES, results, accuracy=avg(is_correct.cast("int"))
        )
        return run.publish(train_stats | metrics)[PREDICTED_TYPES]


def train(run: Run, labelled_products: DataFrame) -> Report:
    """Fit the two model tables on all given products, write them, and return the product and type counts."""
    examples = labelled_products.select(
        col("product_type").alias("type"), _product_tokens().alias("words")
    )
    run.replace(
        WORD_COUNTS,
        examples.select("type", explode("words").alias("word"))
        .groupBy("word", "type")
        .count(),
    )
    vocab_size = run[WORD_COUNTS].select("word").distinct().count()
    unseen_log_prob = log(SMOOTHING / (F.sum(size("words")) + SMOOTHING * vocab_size))
    priors = examples.groupBy("type").agg(
        count("*").alias("products"), unseen_log_prob.alias("log_unseen_word")
    )
    write_metrics = run.replace(TYPE_PRIORS, priors, examples=F.sum("products"))
    return {"examples": write_metrics["examples"] or 0, "types": write_metrics["rows"]}


def with_predicted_type(
    products: DataFrame, model: Tables, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Add ``predicted_type``, the highest-scoring type, to any DataFrame with product name, description and price.

    Ties go to the type that sorts first, and texts with no in-vocabulary words get the most frequent type. ``model``
    holds the tables written by :func:`train`. The returned DataFrame reads from ``scratch``.
    """
    scratch = scratch or ScratchSpace(products.sparkSession)
    keyed_products = products.withColumn("text", row_hash(D_PRODUCT.key))
    known, word_stats = scratch.keep_and_measure(
        _known_words(keyed_products, model), longest=F.max("words")
    )
    unmatched_types = scratch.keep(
        _best_unmatched_types(model, word_stats["longest"] or 0)
    )

    initial_scores = _scored(_initial_candidates(known, unmatched_types), known, model)
    initial_best = scratch.keep(_select_best_type(initial_scores))
    remaining_scores = _scored(
        _remaining_candidates(known, initial_best, unmatched_types, model), known, model
    )
    best_types = _select_best_type(union_all([initial_best, remaining_scores])).select(
        "text", col("type").alias("likeliest")
    )

    most_frequent_type = (
        model[TYPE_PRIORS].agg(most_frequent("type", "products")).scalar()
    )
    predicted_type = coalesce("likeliest", most_frequent_type).alias("predicted_type")
    return lookup(keyed_products, best_types, ["text"]).select(
        *products.columns, predicted_type
    )


def _known_words(keyed_products: DataFrame, model: Tables) -> DataFrame:
    """Return one row per text and in-vocabulary word, with the text's count of such words in ``words``.

    ``before`` is the word's zero-based rank within the text, starting with the word found in the fewest types.
    ``ceiling`` is the word's maximum log probability across types, and ``onward`` is its suffix sum in rank order.
    """
    counts = lookup(model[WORD_COUNTS], model[TYPE_PRIORS], ["type"], "inner")
    word_stats = counts.groupBy("word").agg(
        most_frequent("type", "count").alias("nominee"),
        F.pow(F.max("count") / (F.sum("count") + 1), 2).alias("vote"),
        count("*").alias("types"),
        F.max(col("log_unseen_word") + _word_gain()).alias("ceiling"),
    )
    max_unseen_log_prob = model[TYPE_PRIORS].agg(F.max("log_unseen_word")).scalar()
    words = keyed_products.select(
        "text", explode(_product_tokens()).alias("word")
    ).distinct()
    known = lookup(
        words,
        word_stats.withColumn("ceiling", greatest("ceiling", max_unseen_log_prob)),
        ["word"],
        "inner",
    )

    # Sort in reverse so the suffix sum can be computed as a running total.
    reverse_window = Window.partitionBy("text").orderBy(desc("types"), "word")
    num_words = count("*").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank = num_words - row_number().over(reverse_window)
    suffix_sum = F.sum("ceiling").over(reverse_window)
    return known.withColumns(
        {"words": num_words, "before": rank, "onward": suffix_sum}
    ).drop("types")


def _best_unmatched_types(model: Tables, longest: int) -> DataFrame:
    """Return the best ``type`` and ``score`` for each word count up to ``longest``, assuming no words match."""
    by_product_count = model[TYPE_PRIORS].groupBy("products")
    candidates = by_product_count.agg(
        most_frequent("type", "log_unseen_word").alias("type"),
        F.max("log_unseen_word").alias("log_unseen_word"),
    )
    with_lengths = candidates.withColumn(
        "words", explode(sequence(lit(0).cast("long"), lit(longest)))
    )
    return _select_best_type(
        with_lengths.withColumn("score", _type_score(lit(0))), "words"
    )


def _initial_candidates(known: DataFrame, unmatched_types: DataFrame) -> DataFrame:
    """Return each text's top-voted types, plus the only type that could score highest with no matching words."""
    votes = known.groupBy("text", col("nominee").alias("type")).agg(
        F.round(F.sum("vote"), 9).alias("votes")
    )
    rank = row_number().over(Window.partitionBy("text").orderBy(desc("votes"), "type"))
    top_voted = votes.withColumn("place", rank).filter(
        col("place") <= NUM_INITIAL_CANDIDATES
    )
    best_unmatched = lookup(
        known.filter("before = 0"), unmatched_types, ["words"], "inner"
    )
    return union_all(
        df.select("text", "type") for df in (top_voted, best_unmatched)
    ).distinct()


def _remaining_candidates(
    known: DataFrame, initial_best: DataFrame, unmatched_types: DataFrame, model: Tables
) -> DataFrame:
    """Return the other types that share a word with a text and could reach its best first-pass score.

    Each type is found through its rarest matching word. Its upper bound treats earlier words as unseen and uses
    ``ceiling`` for the rest. If no type's bound reaches the threshold, the word is pruned before the lookup.
    """
    thresholds = initial_best.select(
        "text",
        col("type").alias("leader"),
        (col("score") - _SCORE_TOLERANCE).alias("needed"),
    )
    prefix_scores = unmatched_types.select(col("words").alias("before"), "score")
    words = lookup(
        known.join(thresholds, "text"), prefix_scores, ["before"], "inner"
    ).filter("score + onward >= needed")

    text_window = Window.partitionBy("text")
    suffix_bound = (
        max_by(col("onward") - col("ceiling"), "before").over(text_window).alias("rest")
    )
    lookup_words = words.select(
        "text",
        "leader",
        "needed",
        "word",
        count("*").over(text_window).alias("words"),
        suffix_bound,
    )
    matches = lookup(lookup_words, model[WORD_COUNTS], ["word"], "inner").filter(
        "type != leader"
    )
    gains = matches.groupBy("text", "type", "needed", "words", "rest").agg(
        F.sum(_word_gain()).alias("gain")
    )
    can_reach_threshold = _type_score(col("gain")) + col("rest") >= col("needed")
    return (
        lookup(gains, model[TYPE_PRIORS], ["type"], "inner")
        .filter(can_reach_threshold)
        .select("text", "type")
    )


def _scored(candidates: DataFrame, known: DataFrame, model: Tables) -> DataFrame:
    """Compute the exact ``score`` of each candidate (``text``, ``type``) pair."""
    word_counts = lookup(
        candidates.join(known.select("text", "word"), "text"),
        model[WORD_COUNTS],
        ["word", "type"],
    )
    gains = word_counts.groupBy("text", "type").agg(
        count("*").alias("words"), F.sum(_word_gain()).alias("gain")
    )
    score = _type_score(coalesce("gain", lit(0))).alias("score")
    return lookup(gains, model[TYPE_PRIORS], ["type"], "inner").select(
        "text", "type", score
    )


def _select_best_type(scores: DataFrame, key: str = "text") -> DataFrame:
    return scores.groupBy(key).agg(
        most_frequent("type", "score").alias("type"), F.max("score").alias("score")
    )


def _type_score(gain: Column) -> Column:
    """Return a type's log score for ``words`` tokens, rounded so floating-point summation order cannot break ties."""
    return F.round(log("products") + col("words") * col("log_unseen_word") + gain, 9)


def _word_gain() -> Column:
    """Return the log-probability gain from a word's ``count`` in a type, relative to an unseen word."""
    return log1p(col("count") / SMOOTHING)


def _product_tokens() -> Column:
    """Return the distinct tokens in a product's name and description, plus a token for its log2 price bucket."""
    price_bucket = concat(
        lit("price"), floor(log2(greatest("product_price", lit(1)))).cast("string")
    )
    text = lower(concat_ws(" ", "product_name", "product_description", price_bucket))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
