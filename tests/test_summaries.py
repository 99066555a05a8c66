"""Validate approximate summaries and samples against exact results."""

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from clicksieve import jobs
from clicksieve.operators import bloom, sampling, sketches
from clicksieve.plans import detection_sql, summaries, summaries_sql, tuning
from clicksieve.storage.folders import Folder
from tests.support import rows, sql_rows


def test_reach_estimate_is_close_to_exact_distinct_ip_count(spark, small_data):
    estimated = rows(summaries.approx_window_reach(spark, small_data))
    exact = sql_rows(summaries_sql.EXACT_WINDOW_REACH, small_data)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, n_ips) in zip(estimated, exact):
        assert abs(estimate - n_ips) <= max(2, 0.05 * n_ips)


def test_reach_estimate_is_within_tolerance_at_high_cardinality(spark):
    events_df = spark.range(300_000).selectExpr(
        "string(id % 150000) AS ip", "id % 600 AS unix_time", "1 AS category_id"
    )
    for n_events, estimate in rows(
        sketches.estimate_category_reach(events_df), "events", "approx_ips"
    ):
        assert abs(estimate - n_events / 2) <= 0.05 * n_events / 2


def test_hourly_heavy_hitters_are_within_error_bounds(spark, medium_data):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in rows(summaries.approx_heavy_hitters(spark, medium_data))
    }
    for hour, ip, n_events, total in sql_rows(
        summaries_sql.EXACT_HOURLY_SENDERS, medium_data
    ):
        if (hour, ip) in heavy_hitters:
            estimate, reported_total = heavy_hitters.pop((hour, ip))
            assert (
                reported_total == total
                and abs(estimate - n_events) <= 0.005 * total <= n_events
            )
        else:
            assert n_events < 0.01 * total
    assert not heavy_hitters


def test_finds_heavy_hitters_when_ip_count_far_exceeds_sketch_capacity(spark):
    events_df = spark.range(0, 400_000, 1, 16).selectExpr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 210 = 1 THEN 'light' ELSE string(id) END AS ip",
        "timestamp_seconds(0) AS received_at",
    )
    [(ip, estimate)] = rows(
        sketches.find_heavy_hitters(events_df), "ip", "approx_events"
    )
    assert ip == "" and abs(estimate - 4000) <= 2000


def test_pairwise_partner_overlap_matches_exact_counts(spark, edge_data):
    ips_by_partner = defaultdict(set)
    for partner, ip in sql_rows("SELECT partner, ip FROM banner_requests", edge_data):
        ips_by_partner[partner] |= {ip} - {None}
    pairs = combinations(sorted(ips_by_partner.items()), 2)
    expected = [
        (a, b, len(ips_a | ips_b), len(ips_a & ips_b))
        for (a, ips_a), (b, ips_b) in pairs
    ]
    assert rows(summaries.approx_partner_overlap(spark, edge_data)) == expected


def test_estimates_overlap_when_audiences_exceed_sketch_capacity(spark):
    requests_df = spark.range(400_000).selectExpr(
        "if(id < 200000, 'a', 'b') AS partner",
        "string(id % 300000) AS ip",
        "timestamp_seconds(id % 7200) AS received_at",
    )
    sketches_df = sketches.build_audience_sketches(requests_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 130_000
    [(_, _, union_size, intersection_size)] = rows(
        sketches.estimate_audience_overlap(sketches_df)
    )
    assert (
        abs(union_size - 300_000) <= 15_000
        and abs(intersection_size - 100_000) <= 15_000
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    ips_df = spark.range(200_000).select("id", col("id").cast("string").alias("ip"))
    bloom_df = jobs.publish(
        bloom.build_filter(ips_df.filter("id < 100000")), str(tmp_path)
    )
    assert Folder(spark, str(tmp_path)).size() <= 4 * 100_000 + 4096
    matched_df = bloom.probe_filter(ips_df, bloom_df).filter("maybe_listed")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives <= 500


def test_blocklist_prefilter_checks_every_ip(spark, edge_data):
    expected_sql = """
        SELECT ip, count(*), ip IN (SELECT ip FROM bot_table_renewed
                                    UNION SELECT ip FROM bot_table_fixed)
        FROM ad_events WHERE ip IS NOT NULL GROUP BY ip"""
    assert rows(summaries.blocklist_prefilter(spark, edge_data)) == sql_rows(
        expected_sql, edge_data
    )


def test_review_sample_meets_quota_for_each_stratum(spark, small_data):
    bot_ips = {ip for ip, *_ in sql_rows(detection_sql.BOT_IPS, small_data)}
    event_counts_sql = (
        "SELECT ip, count(*) FROM ad_events WHERE COLUMNS(*) IS NOT NULL GROUP BY ip"
    )
    population = {
        ip: (ip in bot_ips, "small" if n < 10 else "medium" if n < 100 else "large", n)
        for ip, n in sql_rows(event_counts_sql, small_data)
    }
    stratum_sizes = Counter(attributes[:2] for attributes in population.values())
    sample = rows(tuning.review_sample(spark, small_data))
    assert all(
        row == (row[0], *population[row[0]], stratum_sizes[row[1:3]]) for row in sample
    )
    assert Counter(row[1:3] for row in set(sample)) == {
        key: min(n, 20) for key, n in stratum_sizes.items()
    }


def test_stratified_sample_depends_on_seed_not_row_order(spark):
    verdicts_df = spark.range(500).selectExpr(
        "string(id) AS ip", "false AS is_bot", "5 AS events"
    )
    sample = rows(sampling.stratified_sample(verdicts_df, seed=1))
    assert sample == rows(
        sampling.stratified_sample(verdicts_df.orderBy(desc("ip")), seed=1)
    )
    assert sample != rows(sampling.stratified_sample(verdicts_df, seed=2))


def test_empty_input_returns_empty_summaries(spark, empty_data):
    for plan in (
        summaries.approx_window_reach,
        summaries.approx_heavy_hitters,
        summaries.approx_partner_overlap,
        summaries.blocklist_prefilter,
        tuning.review_sample,
    ):
        assert rows(plan(spark, empty_data)) == []
