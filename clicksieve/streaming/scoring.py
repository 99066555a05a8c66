"""Streaming bot detection with a trained model instead of fixed rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.models.classifier import DEFAULT_WINDOWING, BotModel
from clicksieve.models.features import window_features
from clicksieve.operators.cleaning import valid_events
from clicksieve.settings import Windowing
from clicksieve.storage.tables import KeyedTable
from clicksieve.streaming.job import LiveJob
from clicksieve.streaming.windows import compute_running_totals


class ModelScorer(LiveJob):
    """Scores each batch's changed windows with a saved model and upserts them into ``scores``.

    Accepts ad events in any order, with no lateness limit.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_path: str,
        checkpoint: str | None = None,
        windowing: Windowing = DEFAULT_WINDOWING,
    ):
        super().__init__(spark, output, checkpoint)
        self.model = BotModel.load(spark, model_path)
        self.slots = windowing
        self.scores = KeyedTable(
            spark,
            f"{output}/scores",
            "ip string, start_s bigint, clicks bigint, views bigint, n_categories bigint,"
            " score double",
            ["ip", "start_s"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        totals = compute_running_totals(
            valid_events(source), col("unix_time"), self.slots
        )
        scored = totals.withColumn("score", self.model.score(window_features()))
        return scored.withColumnRenamed("start", "start_s")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.upsert(batch_df, batch_id)
