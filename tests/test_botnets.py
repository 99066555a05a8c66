import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from clicksieve.operators import botnets, graphs, overlap
from clicksieve.operators.campaigns import track_campaigns
from clicksieve.plans.botnets import botnet_campaigns
from clicksieve.storage.folders import materialize
from tests.support import make_clicks, rows


@pytest.fixture
def tiny_crowds(monkeypatch):
    """Lower the skew thresholds so that a few IPs trigger hot-key handling."""
    monkeypatch.setattr(overlap, "MEMBERS_PER_TILE", 3)
    monkeypatch.setattr(overlap, "CROWD_PER_TOKEN", 6)
    monkeypatch.setattr(overlap, "MAX_CARRIED", 8)


def make_skewed_clicks() -> list[tuple]:
    """Generate clicks with skewed URLs and times, high-volume IPs and IPs with identical clicks."""
    rng = random.Random(9)
    clicks = [
        (f"ip{n}", f"/{int(rng.expovariate(0.25))}", int(rng.expovariate(1)))
        for n in range(70)
        for _ in range(rng.choice([2, 4, 6, 9, 60]))
    ]
    return clicks + [
        (ip + suffix, *hit) for ip, *hit in clicks if ip < "ip2" for suffix in "ab"
    ]


def sets_by_ip(clicks: list[tuple], token_fn) -> list[tuple[str, set]]:
    tokens_by_ip = defaultdict(set)
    for ip, url, event_s in clicks:
        tokens_by_ip[ip].add(token_fn(url, event_s))
    return sorted(tokens_by_ip.items())


@pytest.mark.parametrize("min_hits", [1, 3])
def test_lockstep_pairs_match_brute_force(spark, tiny_crowds, min_hits):
    clicks = make_skewed_clicks()
    pairs = combinations(sets_by_ip(clicks, lambda url, event_s: (url, event_s)), 2)
    expected = [
        (a, b, len(x & y)) for (a, x), (b, y) in pairs if len(x & y) >= min_hits
    ]
    actual = botnets.lockstep(make_clicks(spark, clicks), min_hits)
    assert rows(actual, "ip_a", "ip_b", "shared_hits") == expected
    networks = botnets.lockstep_networks(make_clicks(spark, clicks), min_hits)
    expected_degrees = Counter(ip for a, b, _ in expected for ip in (a, b))
    assert dict(rows(networks, "ip", "n_links")) == expected_degrees


@pytest.mark.parametrize(
    "least", [Fraction(1, 3), Fraction(3, 5), Fraction(1)], ids=str
)
def test_jaccard_similarity_join_matches_brute_force(spark, tiny_crowds, least):
    clicks = make_skewed_clicks()
    url_sets = [
        (ip, urls)
        for ip, urls in sets_by_ip(clicks, lambda url, _: url)
        if len(urls) >= 3
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(url_sets, 2)
        if len(x & y) >= least * len(x | y)
    ]
    assert (
        rows(botnets.similar_clickers(make_clicks(spark, clicks), least, min_urls=3))
        == expected
    )


def test_lockstep_avoids_pair_explosion_on_hot_keys(spark):
    """60,000 IPs share two hits, plus a third with one other IP. Trying all pairs is infeasible."""
    clicks = spark.range(60_000).selectExpr(
        "string(id) AS ip",
        "'/sale' AS url",
        "explode(array(-1, -2, id div 2)) AS event_s",
        "1 AS clicks",
    )
    assert botnets.lockstep(clicks).count() == 30_000


def test_lockstep_avoids_pair_explosion_when_all_keys_are_hot(spark):
    """Each IP clicks in three of 900 seconds, each shared with 299 others. Five have duplicates."""
    clicks = spark.range(300**2 + 5).selectExpr(
        "string(id) AS ip",
        "'/sale' AS url",
        "stack(3, id % 300, 300 + id div 300 % 300, 600 + (id + id div 300) % 300) AS event_s",
        "1 AS clicks",
    )
    assert botnets.lockstep(clicks).count() == 5


def test_computes_degrees_in_large_botnet_without_enumerating_edges(spark):
    clicks = spark.range(100_000).selectExpr(
        "string(id) AS ip",
        "'/target' AS url",
        "explode(array(-1, -2, -3, id)) AS event_s",
        "1 AS clicks",
    )
    networks = (
        botnets.lockstep_networks(clicks)
        .groupBy("botnet", "botnet_size", "n_links")
        .count()
    )
    assert rows(networks) == [("0", 100_000, 99_999, 100_000)]


def test_connects_similar_bots_without_materializing_pairs(spark, monkeypatch):
    """Each bot samples half of its botnet's 24 hits. Only the last bot belongs to both botnets."""
    rng, materialized_counts = random.Random(11), []
    hit_sets = [
        set(rng.sample(range(24 * (n % 2), 24 * (n % 2 + 1)), 12)) for n in range(1200)
    ]
    hit_sets.append(hit_sets[0] | hit_sets[1])
    clicks = [
        (f"{n:04}", "/", event_s) for n, hits in enumerate(hit_sets) for event_s in hits
    ]

    def materialize_and_count(*args):
        df = materialize(*args)
        materialized_counts.append(df.count())
        return df

    monkeypatch.setattr(overlap, "materialize", materialize_and_count)
    assert rows(botnets.lockstep_networks(make_clicks(spark, clicks))) == [
        (
            f"{n:04}",
            "0000",
            1201,
            sum(len(hits & other_hits) >= 3 for other_hits in hit_sets) - 1,
        )
        for n, hits in enumerate(hit_sets)
    ]
    assert max(materialized_counts) <= len(clicks)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(10).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert dict(rows(components)) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_dense_core_pruning_runs_until_convergence(spark):
    core_edges = [(ip, url) for ip in "ab" for url in "xy"]
    chain_edges = [
        ("a", "0"),
        *((f"ip{n}", str(n + offset)) for n in range(5) for offset in (0, 1)),
    ]
    edges = spark.createDataFrame(core_edges + chain_edges, "ip string, url string")
    assert rows(graphs.find_dense_core(edges, min_urls=2, min_ips=2)) == core_edges


def test_tracks_campaign_across_ip_rotation_split_and_merge(spark):
    def make_attack(hour, ips, url):
        return [(ip, url, 3600 * hour + second) for ip in ips for second in range(3)]

    clicks = [
        *make_attack(0, "ab", "/first"),
        *make_attack(1, "cdef", "/first"),
        *make_attack(2, "cd", "/second"),
        *make_attack(2, "ef", "/third"),
        *make_attack(3, "deg", "/fourth"),
        *make_attack(3, "yz", "/unrelated"),
    ]
    assert rows(track_campaigns(make_clicks(spark, clicks))) == [
        ("a@0", 0, "a", 2, 2, 1, 1, "born", "continued"),
        ("a@0", 3600, "c", 4, 4, 1, 0, "continued", "split"),
        ("a@0", 7200, "c", 2, 0, 1, 1, "continued", "continued"),
        ("a@0", 7200, "e", 2, 0, 1, 1, "continued", "continued"),
        ("a@0", 10800, "d", 3, 1, 1, 1, "merged", "ended"),
        ("y@10800", 10800, "y", 2, 2, 1, 1, "born", "ended"),
    ]


def test_empty_input_produces_no_campaigns(spark, empty_data):
    assert botnet_campaigns(spark, empty_data).isEmpty()
