"""Predict a ticket's borough from its street and precinct.

The model is naive Bayes over label counts, with back-off smoothing: a rare street spelling backs off to
its street key, and a rare street key or precinct to the citywide prior. For a frequent pair of spelling
and precinct, the pair's own counts dominate. Training takes a few aggregations, and prediction a few joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.boroughs import BOROUGHS, UNKNOWN, borough_key
from kerbpin.functions.common import evaluate_once, percent, total
from kerbpin.functions.streets import street_key
from kerbpin.lineage import checkpoint_with_metrics
from kerbpin.operators.joins import Lookup

FEATURES = ["street_name", "violation_precinct"]

# Counts and probabilities are arrays in this order, so ties go to the first name alphabetically.
_LABELS = sorted(BOROUGHS)
# Pseudo-count: the weight of the back-off estimate, in rows, relative to the observed counts.
_SMOOTHING_WEIGHT = 0.5


def predict_boroughs(tickets: DataFrame, held_out: Column) -> DataFrame:
    """Return a ``predicted_borough`` for each street and precinct pair with unlabelled or held-out rows.

    ``ticket_rows`` counts those rows, ``held_out_rows`` the labelled ones among them, and
    ``correct_rows`` those whose label matches the prediction. Held-out labels are excluded from training.
    """
    pair_counts, city_metrics = checkpoint_with_metrics(
        _label_counts(tickets, held_out), counts=_sum_per_label("trained")
    )
    training_row_count = sum(city_metrics["counts"])
    prior = F.lit(
        [
            (count + 1) / (training_row_count + len(_LABELS))
            for count in city_metrics["counts"]
        ]
    )

    pairs_to_predict = pair_counts.filter(F.col("ticket_rows") > 0)
    for feature in ("street_key", *FEATURES):
        counts = pair_counts.groupBy(feature).agg(
            _sum_per_label("trained").alias(f"by_{feature}")
        )
        pairs_to_predict = Lookup(counts, [feature], match_nulls=True).inner(
            pairs_to_predict
        )

    street_probs = _smooth_probabilities(
        "by_street_name", _smooth_probabilities("by_street_key", prior)
    )
    precinct_lift = F.zip_with(
        _smooth_probabilities("by_violation_precinct", prior), prior, lambda a, b: a / b
    )
    scored = pairs_to_predict.withColumn(
        "joint", F.zip_with(street_probs, precinct_lift, lambda a, b: a * b)
    )
    naive_bayes_probs = F.transform("joint", lambda score: score / _array_sum("joint"))
    scored = scored.withColumn(
        "belief", _smooth_probabilities("trained", naive_bayes_probs)
    )

    best_position = F.array_position("belief", F.array_max("belief")).cast("int")
    is_trained = F.lit(training_row_count > 0)
    return scored.select(
        *FEATURES,
        "ticket_rows",
        F.when(is_trained, F.element_at(F.lit(_LABELS), best_position)).alias(
            "predicted_borough"
        ),
        _array_sum("held_out").cast("bigint").alias("held_out_rows"),
        F.when(is_trained, F.element_at("held_out", best_position)).alias(
            "correct_rows"
        ),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out row count, the number predicted correctly and the percent accuracy."""
    return predictions.agg(
        total("held_out_rows").alias("held_out_rows"),
        total("correct_rows").alias("correct_rows"),
        percent(total("correct_rows"), total("held_out_rows")).alias(
            "accuracy_percent"
        ),
    )


def _label_counts(tickets: DataFrame, held_out: Column) -> DataFrame:
    """Count training and held-out rows by label, plus rows to predict, per street spelling and precinct."""
    label = F.col("label")
    is_held_out = F.col("is_held_out")
    examples = tickets.select(
        *FEATURES,
        borough_key("violation_county").alias("label"),
        F.coalesce(held_out, F.lit(False)).alias("is_held_out"),
    )
    pair_counts = examples.groupBy(*FEATURES).agg(
        _build_label_array(
            lambda index: F.count_if((label == _LABELS[index]) & ~is_held_out)
        ).alias("trained"),
        _build_label_array(
            lambda index: F.count_if((label == _LABELS[index]) & is_held_out)
        ).alias("held_out"),
        F.count_if((label == UNKNOWN) | is_held_out).alias("ticket_rows"),
    )
    return pair_counts.withColumn(
        "street_key", evaluate_once(street_key("street_name"))
    )


def _build_label_array(build_element: Callable[[int], Column]) -> Column:
    return F.array(*map(build_element, range(len(_LABELS))))


def _sum_per_label(counts_column: str) -> Column:
    return _build_label_array(lambda index: total(F.col(counts_column)[index]))


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, value: acc + value)


def _smooth_probabilities(counts_column: str, prior: Column) -> Column:
    """Convert label counts to probabilities, smoothed towards ``prior`` when the counts are low."""
    total_weight = _array_sum(counts_column) + _SMOOTHING_WEIGHT
    return F.zip_with(
        counts_column,
        prior,
        lambda count, prob: (count + _SMOOTHING_WEIGHT * prob) / total_weight,
    )
