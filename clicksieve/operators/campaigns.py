"""Track botnets over time as they rotate IPs and target URLs.

A *network* is a connected component of IPs that click in lockstep within one hour. It continues
a network from the previous hour if the two share an IP or a target. A *campaign* is a connected
component of these parent-child links, so it survives a full rotation of either IPs or targets,
as long as both don't change in the same hour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from clicksieve.functions.times import floor_to
from clicksieve.operators.botnets import MIN_SHARED_HITS, build_hit_sets, find_botnets
from clicksieve.operators.graphs import connected_components
from clicksieve.operators.joins import lookup
from clicksieve.settings import HOUR_S
from clicksieve.storage.folders import materialize, storing_only_its_result


@storing_only_its_result
def track_campaigns(
    requests: DataFrame, min_hits: int = MIN_SHARED_HITS, period_s: int = HOUR_S
) -> DataFrame:
    """Assign networks to campaigns, returning one row per network and hour.

    ``network`` is the network's smallest IP, and ``campaign`` is derived from the campaign's first
    network. ``ips`` and ``targets`` count the network's IPs and the URLs it dominates; ``new_ips``
    and ``new_targets`` count those that were in no network in the previous hour. ``origin`` is
    ``born``, ``continued`` or ``merged``, and ``fate`` is ``ended``, ``continued`` or ``split``.
    """
    hourly_ip = struct(floor_to(col("event_s"), period_s).alias("hour_s"), "ip")
    hits = build_hit_sets(requests, hourly_ip)
    assets = _get_network_assets(find_botnets(hits, min_hits), hits)
    # An asset belongs to one network per hour, so this join is one-to-one.
    prev_assets = assets.select(
        "kind",
        "asset",
        (col("hour_s") + period_s).alias("hour_s"),
        col("network").alias("parent"),
    )
    lineage = materialize(
        assets.join(prev_assets, ["kind", "asset", "hour_s"], "left"), "inherited"
    )
    edges = (
        lineage.filter(col("parent").isNotNull()).select("parent", "network").distinct()
    )
    campaigns = connected_components(edges.toDF("a", "b")).toDF(
        "network", "first_network"
    )
    child_counts = edges.groupBy(col("parent").alias("network")).agg(
        count("*").alias("children")
    )

    is_ip = col("kind") == "ip"
    is_new = col("parent").isNull()
    networks = lineage.groupBy("network").agg(
        count_if(is_ip).alias("ips"),
        count_if(is_ip & is_new).alias("new_ips"),
        count_if(~is_ip).alias("targets"),
        count_if(~is_ip & is_new).alias("new_targets"),
        count_distinct("parent").alias("parents"),
    )
    first_network = coalesce("first_network", "network")
    return (
        networks.join(campaigns, "network", "left")
        .join(child_counts, "network", "left")
        .select(
            concat_ws("@", first_network["ip"], first_network["hour_s"]).alias(
                "campaign"
            ),
            col("network.hour_s").alias("hour_s"),
            col("network.ip").alias("network"),
            "ips",
            "new_ips",
            "targets",
            "new_targets",
            _label_by_count("parents", "born", "continued", "merged").alias("origin"),
            _label_by_count("children", "ended", "continued", "split").alias("fate"),
        )
    )


def _get_network_assets(members: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each network's assets for its hour: its IPs and the URLs it dominates.

    A network dominates a URL if multiple member IPs click it and account for most of its hits.
    This prevents popular pages from linking unrelated networks.
    """
    network = col("network")
    network_hits = when(col("network").isNotNull(), col("hits"))
    url_assets = (
        lookup(hits, members, ["member"], "left")
        .groupBy("member.hour_s", col("url").alias("asset"), network)
        .agg(
            count("*").alias("hits"),
            (F.min("member.ip") != F.max("member.ip")).alias("joint"),
        )
        .groupBy("hour_s", "asset")
        .agg(
            max_by(when(col("joint"), network), network_hits).alias("network"),
            (2 * F.max(network_hits) > F.sum("hits")).alias("dominated"),
        )
        .filter(col("dominated") & network.isNotNull())
        .select(lit("url").alias("kind"), "asset", "hour_s", "network")
    )
    ip_assets = members.select(
        lit("ip").alias("kind"),
        col("member.ip").alias("asset"),
        "member.hour_s",
        "network",
    )
    return materialize(ip_assets.unionByName(url_assets), "network-assets")


def _label_by_count(count_col: str, if_none: str, if_one: str, if_many: str) -> Column:
    return (
        when(col(count_col) > 1, if_many)
        .when(col(count_col) == 1, if_one)
        .otherwise(if_none)
    )
