"""Unsupervised anomaly detection that ranks IP addresses by their behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sqrt

from clicksieve.models.features import BEHAVIOUR_FEATURES, build_behaviour_features
from clicksieve.operators.sequences import with_row_number
from clicksieve.storage.folders import materialize

MIN_SCALE = 0.05
"""Lower bound on the scale, so that a near-constant feature does not dominate the score."""


def rank_anomalies(events: DataFrame) -> DataFrame:
    """Return each IP address with its anomaly ``score`` and its rank (``place``) by descending score.

    The score is the Euclidean distance from the feature medians, with each feature scaled by its
    interquartile range. Unlike the mean and standard deviation, both are robust to bot outliers.
    """
    ip_features = materialize(build_behaviour_features(events), "ip-features")
    quartiles = ip_features.approxQuantile(BEHAVIOUR_FEATURES, [0.25, 0.5, 0.75], 1e-4)
    squared_distance = lit(0.0)
    for feature, feature_quartiles in zip(BEHAVIOUR_FEATURES, quartiles):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        squared_distance += ((col(feature) - median) / max(q3 - q1, MIN_SCALE)) ** 2
    scored_ips = ip_features.select(
        "ip", "events", sqrt(squared_distance).alias("score")
    )
    ranked_ips = with_row_number(
        scored_ips.withColumn("falling", -col("score")), [], ["falling", "ip"], "place"
    )
    return ranked_ips.drop("falling")
