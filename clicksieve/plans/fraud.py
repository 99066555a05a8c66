"""Reports on the impact and origin of bot traffic."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import fraud, networks, rates, verdicts
from clicksieve.plans.inputs import load_events, load_requests
from clicksieve.sources.tables import read_table


def wasted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad spend on events in flagged windows, per category."""
    tagged_events = verdicts.with_bot_flag(load_events(spark, data_dir))
    return fraud.compute_spend_by_category(
        tagged_events, read_table(spark, data_dir, "category_rates")
    )


def partner_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of requests from blocked IPs, per partner and hour."""
    return fraud.compute_hourly_partner_traffic(
        rates.with_block_flag(load_requests(spark, data_dir))
    )


def top_attacked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's top ten pages by number of requests from blocked IPs."""
    return fraud.find_top_attacked_pages(
        rates.with_block_flag(load_requests(spark, data_dir))
    )


def page_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-page click spikes, which reveal low-rate attacks distributed across many IPs."""
    return fraud.find_click_spikes(load_requests(spark, data_dir))


def subnet_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged IPs in each /24 and /16 subnet."""
    return networks.compute_subnet_shares(
        verdicts.compute_ip_verdicts(load_events(spark, data_dir))
    )


def bot_network_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flagged IP with its network, such as a data centre or residential ISP."""
    flagged_ips = verdicts.get_flagged_ips(load_events(spark, data_dir)).select(
        "ip", "flagged_windows"
    )
    return networks.with_network(
        flagged_ips, read_table(spark, data_dir, "network_ranges")
    )
