"""Tests that compare batch jobs and reports with their reference SQL."""

import re

import pytest

from clicksieve.plans import (
    behaviour,
    behaviour_sql,
    bot_lists,
    bot_lists_sql,
    botnets,
    botnets_sql,
    detection,
    detection_sql,
    feeds,
    feeds_sql,
    fraud,
    fraud_sql,
    summaries,
    summaries_sql,
    tuning,
    tuning_sql,
)
from tests.support import assert_matches_sql, run_selected_checks

PLAN_SQL_PAIRS = [
    (detection.per_second_counts, detection_sql.PER_SECOND_COUNTS),
    (detection.window_counts, detection_sql.WINDOW_COUNTS),
    (detection.rule_hits, detection_sql.RULE_HITS),
    (detection.bot_ips, detection_sql.BOT_IPS),
    (detection.bot_preview, detection_sql.BOT_PREVIEW),
    (detection.clean_ips, detection_sql.CLEAN_IPS),
    (detection.trailing_counts, detection_sql.TRAILING_COUNTS),
    (detection.ip_totals_from_partials, detection_sql.IP_TOTALS_FROM_PARTIALS),
    (detection.tag_events, detection_sql.TAG_EVENTS),
    (detection.rate_bursts, detection_sql.RATE_BURSTS),
    (
        detection.window_click_rate_transitions,
        detection_sql.WINDOW_CLICK_RATE_TRANSITIONS,
    ),
    (detection.category_transitions, detection_sql.CATEGORY_TRANSITIONS),
    (detection.site_log_bots, detection_sql.SITE_LOG_BOTS),
    (detection.batch_bot_backfill, detection_sql.BATCH_BOT_BACKFILL),
    (detection.late_data_correction, detection_sql.LATE_DATA_CORRECTION),
    (bot_lists.list_current_bots, bot_lists_sql.LIST_CURRENT_BOTS),
    (bot_lists.bot_table_upsert, bot_lists_sql.BOT_TABLE_UPSERT),
    (bot_lists.bot_table_insert_if_absent, bot_lists_sql.BOT_TABLE_INSERT_IF_ABSENT),
    (bot_lists.ban_periods_renewed, bot_lists_sql.BAN_PERIODS_RENEWED),
    (bot_lists.ban_periods_fixed, bot_lists_sql.BAN_PERIODS_FIXED),
    (bot_lists.active_bots_timeline, bot_lists_sql.ACTIVE_BOTS_TIMELINE),
    (bot_lists.expiry_policy_gaps, bot_lists_sql.EXPIRY_POLICY_GAPS),
    (feeds.decode_messages, feeds_sql.DECODE_MESSAGES),
    (feeds.rejected_messages, feeds_sql.REJECTED_MESSAGES),
    (feeds.load_partner_files, feeds_sql.LOAD_PARTNER_FILES),
    (feeds.unified_event_log, feeds_sql.UNIFIED_EVENT_LOG),
    (feeds.compact_event_store, feeds_sql.COMPACT_EVENT_STORE),
    (feeds.partner_file_quality, feeds_sql.PARTNER_FILE_QUALITY),
    (feeds.resent_partner_files, feeds_sql.RESENT_PARTNER_FILES),
    (feeds.topic_offset_audit, feeds_sql.TOPIC_OFFSET_AUDIT),
    (feeds.load_per_minute, feeds_sql.LOAD_PER_MINUTE),
    (feeds.sender_clock_faults, feeds_sql.SENDER_CLOCK_FAULTS),
    (feeds.watermark_loss, feeds_sql.WATERMARK_LOSS),
    (tuning.rule_quality, tuning_sql.RULE_QUALITY),
    (tuning.rule_agreement, tuning_sql.RULE_AGREEMENT),
    (tuning.threshold_sweep, tuning_sql.THRESHOLD_SWEEP),
    (tuning.window_size_sweep, tuning_sql.WINDOW_SIZE_SWEEP),
    (tuning.detection_latency, tuning_sql.DETECTION_LATENCY),
    (tuning.redelivery_impact, tuning_sql.REDELIVERY_IMPACT),
    (fraud.wasted_spend, fraud_sql.WASTED_SPEND),
    (fraud.partner_fraud_report, fraud_sql.PARTNER_FRAUD_REPORT),
    (fraud.top_attacked_pages, fraud_sql.TOP_ATTACKED_PAGES),
    (fraud.page_click_spikes, fraud_sql.PAGE_CLICK_SPIKES),
    (fraud.subnet_bot_share, fraud_sql.SUBNET_BOT_SHARE),
    (fraud.bot_network_lookup, fraud_sql.BOT_NETWORK_LOOKUP),
    (botnets.lockstep_pairs, botnets_sql.LOCKSTEP_PAIRS),
    (botnets.botnet_components, botnets_sql.BOTNET_COMPONENTS),
    (botnets.similar_ip_pairs, botnets_sql.SIMILAR_IP_PAIRS),
    (botnets.dense_click_core, botnets_sql.DENSE_CLICK_CORE),
    (botnets.suspicion_spread, botnets_sql.SUSPICION_SPREAD),
    (summaries.approx_window_quantiles, summaries_sql.WINDOW_QUANTILES),
    (behaviour.cadence_profile, behaviour_sql.CADENCE_PROFILE),
    (behaviour.transition_matrix, behaviour_sql.TRANSITION_MATRIX),
    (behaviour.transition_model_scores, behaviour_sql.TRANSITION_MODEL_SCORES),
]


@pytest.fixture(scope="module", params=["small_data", "edge_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def check_plan(plan, sql):
        result = plan(spark, data_dir)
        physical_plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", physical_plan
        )
        return assert_matches_sql(result, sql, data_dir)

    return run_selected_checks(request, check_plan)


@pytest.mark.parametrize(
    "plan, sql", PLAN_SQL_PAIRS, ids=[plan.__name__ for plan, _ in PLAN_SQL_PAIRS]
)
def test_plan_matches_reference_sql(comparisons, data_dir, edge_data, plan, sql):
    n_rows = comparisons[plan].result()
    if data_dir == edge_data:
        assert n_rows > 0, "the edge cases give this plan nothing to find"


def test_detector_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data, capsys
):
    detection.rule_hits(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*IsNotNull\(ip\)", plan)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<unix_time:bigint,category_id:bigint,ip:string,type_id:string>"
    ]
