"""Markov chain models that distinguish bots from humans by their category transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, exp, log, when, zeroifnull

from clicksieve.functions.columns import sum_or_zero
from clicksieve.models.features import filter_training_labels
from clicksieve.operators.joins import lookup
from clicksieve.operators.paths import steps
from clicksieve.storage.folders import materialize

_CLASSES = {"bot": True, "person": False}


def score_paths(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a Markov chain per class, with add-one smoothing, and score every IP against both.

    ``bot_fit`` and ``person_fit`` are the mean log-probability of an IP's transitions; ``odds`` is
    the geometric mean of the bot-to-person likelihood ratio per transition.
    """
    transition_keys = ["from_category", "category_id"]
    transitions = steps(events)
    transitions = materialize(
        transitions.groupBy("ip", *transition_keys).agg(count("*").alias("n")),
        "ip-steps",
    )
    n_categories = transitions.agg(count_distinct("category_id")).first()[0]
    transitions = transitions.filter(col("from_category").isNotNull())
    n = col("n")
    class_counts = [
        sum_or_zero(when(col("is_bot") == label, n)).alias(name)
        for name, label in _CLASSES.items()
    ]
    transition_counts = (
        lookup(transitions, filter_training_labels(labels), ["ip"])
        .groupBy(*transition_keys)
        .agg(*class_counts)
    )
    origin_counts = transition_counts.groupBy("from_category").agg(
        *(F.sum(name).alias(f"{name}_origin") for name in _CLASSES)
    )
    joined = lookup(
        lookup(transitions, transition_counts, transition_keys, "left"),
        origin_counts,
        ["from_category"],
        "left",
    )
    mean_log_probs = []
    for name in _CLASSES:
        probability = (zeroifnull(name) + 1) / (
            zeroifnull(f"{name}_origin") + n_categories
        )
        mean_log_probs.append(
            (F.sum(n * log(probability)) / F.sum(n)).alias(f"{name}_fit")
        )
    return (
        joined.groupBy("ip")
        .agg(F.sum(n).alias("n_steps"), *mean_log_probs)
        .withColumn("odds", exp(col("bot_fit") - col("person_fit")))
    )
