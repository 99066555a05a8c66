"""Tests for the operators that mitigate data skew by spreading a hot key across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clicksieve.operators import paths, sequences
from clicksieve.operators.intervals import mark_covered
from clicksieve.operators.joins import lookup, asof_join
from clicksieve.session import defaults
from tests.support import make_events, random_events, rows


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_PIECE", 10)


@pytest.mark.parametrize("max_cuts", [3, 1000])
def test_scans_carry_state_across_chunks(spark, tiny_pieces, monkeypatch, max_cuts):
    monkeypatch.setattr(sequences, "MAX_CUTS", max_cuts)
    values = random.Random(5).choices(range(1000), k=300)
    input_df = spark.createDataFrame(
        [("cold", 7, 1), *(("hot", i, value) for i, value in enumerate(values))],
        "key string, at long, value long",
    )

    def collect_column(df, column):
        return [value for _, _, value in rows(df, "key", "at", column)]

    previous_df = sequences.with_previous(input_df, ["key"], ["at"])
    assert collect_column(previous_df, "previous.at") == [None, None, *range(299)]
    assert collect_column(
        sequences.with_row_number(input_df, ["key"], ["at"], "n"), "n"
    ) == [1, *range(1, 301)]
    assert collect_column(
        sequences.with_row_number(input_df, [], ["key", "at"], "n"), "n"
    ) == list(range(1, 302))
    running_max_df = sequences.with_max_before(
        input_df, ["key"], ["at"], col("value"), "highest"
    )
    assert collect_column(running_max_df, "highest") == [
        None,
        None,
        *accumulate(values[:-1], max),
    ]


def test_duplicate_events_are_merged_without_changing_transitions(spark, tiny_pieces):
    events = make_events(spark, random_events(seed=6))
    duplicates = events.filter("event_id = 5").withColumn(
        "n", expr("explode(sequence(1, 900))")
    )
    skewed_df = events.unionByName(duplicates.drop("n"))
    assert rows(paths.steps(skewed_df).filter("event_id = 5"), "copies") == [(901,)]
    assert rows(paths.get_category_transitions(skewed_df)) == rows(
        paths.get_category_transitions(events)
    )


def test_lookup_uses_skew_join_for_hot_key(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    facts = spark.range(0, 90_000, 1, 8).withColumn(
        "key", expr("if(id % 10 = 0, id, 1)")
    )
    with defaults(spark, skew_join_conf):
        key_counts = facts.groupBy("key").count()
        joined_df = lookup(facts, key_counts, ["key"]).agg(F.max("count"), F.max("id"))
        assert tuple(joined_df.collect()[0]) == (81_000, 89_999)
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_asof_join_matches_latest_row_within_tolerance(spark):
    right_times = random.Random(7).choices(range(-200, 200), k=40)
    left_df = spark.range(-220, 220).select(lit("a").alias("key"), "id")
    right_df = spark.createDataFrame(
        [("b", 0), *(("a", t) for t in right_times)], "key string, at long"
    )
    expected = [
        (time, max((t for t in right_times if time - 9 <= t <= time), default=None))
        for time in range(-220, 220)
    ]
    assert (
        rows(asof_join(left_df, "id", right_df, "at", ["key"], 9), "id", "at")
        == expected
    )


def test_overlapping_intervals_mark_each_row_once(spark):
    rng = random.Random(8)
    intervals = [
        (start, start + rng.randint(10, 35))
        for start in rng.choices(range(-300, 300), k=20)
    ]
    points_df = spark.range(-320, 350).select(lit("a").alias("ip"), "id")
    intervals_df = spark.createDataFrame(
        intervals, "from_s long, to_s long"
    ).withColumn("ip", lit("a"))
    expected = [
        (time, any(start <= time < end for start, end in intervals))
        for time in range(-320, 350)
    ]
    assert (
        rows(mark_covered(points_df, "id", intervals_df, 10), "id", "is_bot")
        == expected
    )
