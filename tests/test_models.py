"""Tests for the ML models, evaluated on labels not used in training."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clicksieve.models import classifier, clusters
from clicksieve.plans import behaviour, inputs_sql, live
from clicksieve.plans.inputs import load_events
from clicksieve.sources.tables import read_table
from tests.support import make_events, rows, sql_rows


def compute_roc_auc(
    scores: dict[str, float], data_dir: str, label_filter: str = "held_out"
) -> float:
    """Return the probability that a random bot outscores a random human, counting ties as half."""
    labels = sql_rows(
        f"SELECT ip, is_bot FROM ip_labels WHERE {label_filter}", data_dir
    )
    bot_scores, human_scores = (
        np.array(
            [scores[ip] for ip, is_bot in labels if is_bot is label and ip in scores]
        )
        for label in (True, False)
    )
    assert min(len(bot_scores), len(human_scores)) >= 30
    return (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2


def test_classifier_detects_held_out_bots(spark, medium_data):
    result = rows(behaviour.bot_classifier(spark, medium_data))
    event_counts_sql = (
        "SELECT ip, count(*) FROM ad_events WHERE COLUMNS(*) IS NOT NULL GROUP BY ip"
    )
    assert [row[:2] for row in result] == sql_rows(event_counts_sql, medium_data)
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for *_, score, prediction in result
    )
    assert (
        compute_roc_auc({ip: score for ip, _, score, _ in result}, medium_data) >= 0.88
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data):
    events = load_events(spark, small_data)
    labels = read_table(spark, small_data, "ip_labels")
    flipped_labels = labels.withColumn("is_bot", col("is_bot") != col("held_out"))
    scores = rows(classifier.classify_ips(events, labels))
    assert rows(classifier.classify_ips(events, flipped_labels)) == scores


def test_single_class_training_set_yields_neutral_scores(spark, small_data):
    labels = read_table(spark, small_data, "ip_labels").filter("is_bot")
    scores = classifier.classify_ips(load_events(spark, small_data), labels)
    assert set(rows(scores, "score")) == {(0.5,)}


def test_streaming_model_detects_held_out_bots(spark, medium_data):
    result = live.live_model_scoring(spark, medium_data)
    windows_sql = inputs_sql.aggregate_windows("valid_events", slide=600)
    totals_sql = f"WITH {inputs_sql.VALID_EVENTS_CTE} SELECT * EXCLUDE (is_bot) FROM {windows_sql}"
    assert rows(result.drop("score")) == sql_rows(totals_sql, medium_data)
    max_scores = dict(rows(result.groupBy("ip").agg(F.max("score"))))
    assert compute_roc_auc(max_scores, medium_data) >= 0.78


@pytest.mark.parametrize(
    "model", [classifier.BotModel(), classifier.BotModel(-0.1, {"a": 1 / 3})]
)
def test_model_save_load_round_trip(spark, tmp_path, model):
    model.save(spark, str(tmp_path / "model"))
    assert classifier.BotModel.load(spark, str(tmp_path / "model")) == model


def test_anomaly_scores_detect_bots_without_labels(spark, medium_data):
    ranked = rows(behaviour.anomaly_scores(spark, medium_data), "place", "score", "ip")
    assert [rank for rank, _, _ in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[2]))
    assert (
        compute_roc_auc({ip: score for _, score, ip in ranked}, medium_data, "true")
        >= 0.8
    )


def test_clusters_converge_with_low_inertia(spark, medium_data):
    result = rows(behaviour.behaviour_clusters(spark, medium_data))
    profiles_sql = f"""
        WITH {inputs_sql.VALID_EVENTS_CTE}
        SELECT ip, count(*), count(*) FILTER (is_click) / count(*), count(DISTINCT category_id),
               count(DISTINCT {inputs_sql.floor_to("unix_time", 60)})
        FROM valid_events GROUP BY ip"""
    assert [row[:-1] for row in result] == sql_rows(profiles_sql, medium_data)
    _, events, click_rate, categories, minutes, cluster_ids = map(
        np.array, zip(*result)
    )
    features = np.column_stack([click_rate, *np.log([events, categories, minutes])])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == set(range(6))
    centroids = np.array([features[cluster_ids == i].mean(axis=0) for i in range(6)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_profiles_count_distinct_minutes_exactly_without_expand(spark, capsys):
    times = [-(2**63), 2**63 - 1, *range(-8000, 8000, 45)]
    events = [("a", time, category, "click") for time in times for category in range(3)]
    profiles = clusters._build_profiles(
        make_events(spark, [*events, ("b", 63 * 60, 1, "view")])
    )
    distinct_minutes = len({time // 60 for time in times})
    assert rows(profiles) == [
        ("a", len(events), 1.0, 3, distinct_minutes),
        ("b", 1, 0.0, 1, 1),
    ]
    profiles.explain()
    assert "Expand" not in capsys.readouterr().out


@pytest.mark.parametrize("kinds", [1, 6, 7])
def test_cluster_count_is_min_of_distinct_profiles_and_k(spark, kinds):
    ips = [f"{n}{suffix}" for n in range(kinds) for suffix in "ab" * 2**n]
    events = [(ip, 0, 1, "view") for ip in ips]
    assignments = set(
        rows(clusters.cluster_ips(make_events(spark, events)), "events", "cluster_no")
    )
    assert len(assignments) == kinds
    assert {cluster_id for _, cluster_id in assignments} == set(range(min(kinds, 6)))


def test_empty_input_yields_no_scores(spark, empty_data):
    for plan in (
        behaviour.bot_classifier,
        behaviour.anomaly_scores,
        behaviour.behaviour_clusters,
        live.live_model_scoring,
    ):
        assert rows(plan(spark, empty_data)) == []
