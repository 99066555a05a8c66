"""Logistic regression bot classifiers trained on labelled IPs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, map_from_arrays

from clicksieve.models.features import (
    BEHAVIOUR_FEATURES,
    build_behaviour_features,
    filter_training_labels,
    window_features,
)
from clicksieve.operators.joins import lookup
from clicksieve.operators.windows import compute_window_runs
from clicksieve.settings import RECENT_S, Windowing
from clicksieve.storage.folders import materialize, working_space

DEFAULT_WINDOWING = Windowing(RECENT_S, RECENT_S)
"""Ten-minute tumbling windows, as scored by the streaming model."""


@dataclass(frozen=True)
class BotModel:
    """A logistic regression model evaluated as a column expression, in batch or streaming.

    The default, untrained model has no weights and scores every row 0.5.
    """

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, examples: DataFrame, feature_cols: Sequence[str]) -> "BotModel":
        """Train on rows with ``is_bot``, ``weight`` and the feature columns.

        Returns an untrained model unless both classes are present.
        """
        if examples.select("is_bot").distinct().count() < 2:
            return cls()
        training_data = examples.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col("is_bot").cast("double").alias("label"),
            "weight",
        )
        model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25).fit(
            training_data
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted bot probability."""
        terms = (
            features[name] * weight for name, weight in sorted(self.weights.items())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single JSON record."""
        names = lit(list(self.weights))
        values = lit(list(self.weights.values()))
        weights = map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        columns = [lit(self.intercept).alias("intercept"), weights.alias("weights")]
        spark.range(1, numPartitions=1).select(*columns).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BotModel":
        row = spark.read.json(
            path, "intercept double, weights map<string, double>"
        ).first()
        return cls(row.intercept, row.weights)


def classify_ips(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled IPs and assign every IP a ``score`` from 0 to 1."""
    features = materialize(build_behaviour_features(events), "ip-features")
    examples = features.join(filter_training_labels(labels), "ip").withColumn(
        "weight", lit(1.0)
    )
    model = BotModel.fit(examples, BEHAVIOUR_FEATURES)
    score = model.score({name: col(name) for name in BEHAVIOUR_FEATURES})
    scored = features.select("ip", "events", score.alias("score"))
    return scored.withColumn("predicted_bot", col("score") >= 0.5)


def train_window_model(
    events: DataFrame, labels: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> BotModel:
    """Train a per-window classifier on the windows of the labelled IPs.

    Each IP has the same total weight regardless of its window count. Identical windows are
    aggregated into one weighted example, so fitting is as fast on a year of traffic as on a day.
    """
    count_cols = ["clicks", "views", "n_categories"]
    runs = compute_window_runs(events, windowing).select("ip", "windows", *count_cols)
    with working_space(events.sparkSession):
        labelled = materialize(
            lookup(runs, filter_training_labels(labels), ["ip"]), "labelled-windows"
        )
        windows_per_ip = labelled.groupBy("ip").agg(
            F.sum("windows").alias("ip_windows")
        )
        examples = (
            lookup(labelled, windows_per_ip, ["ip"])
            .groupBy("is_bot", *count_cols)
            .agg(F.sum(col("windows") / col("ip_windows")).alias("weight"))
            .withColumns(window_features())
        )
        return BotModel.fit(
            materialize(examples, "window-examples"), list(window_features())
        )
