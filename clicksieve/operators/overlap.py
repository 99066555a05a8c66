"""Exact set-similarity self-join that avoids comparing all pairs.

Uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008). Tokens are globally ordered by
ascending frequency. If two sets share ``k`` tokens, their first shared token is not among the last
``k - 1`` of either. A set's most frequent tokens therefore never generate candidate pairs; they
are only used to verify the candidates generated by rarer tokens.

A set with many frequent tokens still has some in its prefix. When a token's frequency far exceeds
the number of tokens remaining in the set, the token is *deferred*: sets that both defer it are
joined on a composite key of two tokens instead. This avoids a quadratic self-join on hot tokens,
and only the few very large sets are joined with every member that has such a token.

The input has one distinct row per ``member`` and ``token``. Both may be of any type.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clicksieve.functions.columns import checksum, let
from clicksieve.functions.times import floor_div
from clicksieve.operators.graphs import connected_components
from clicksieve.operators.joins import lookup
from clicksieve.operators.sequences import with_row_number
from clicksieve.storage.folders import Folder, materialize, get_shared_folder

MEMBERS_PER_TILE = 256
"""Approximate members per salt bucket (tile) when a token's join is spread across tasks."""

CROWD_PER_TOKEN = 32
"""A token is deferred if its frequency exceeds this multiple of the set's remaining tokens."""

MAX_CARRIED = 512
"""Maximum number of tokens for a high-degree member's set to be passed inline through the join."""

_PAIR_COLUMNS = ("small", "large", "small_size", "large_size")


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum number of tokens two sets must share, as a function of their sizes."""

    of_pair: Callable[[Column, Column], Column]
    """Minimum overlap for two set sizes. Must be non-decreasing in both."""

    with_any: Callable[[Column], Column]
    """Lower bound on the overlap that a set of this size needs with any other set."""


def overlap_at_least(min_overlap: int) -> OverlapThreshold:
    """Require at least ``min_overlap`` shared tokens, regardless of set size."""
    return OverlapThreshold(lambda _a, _b: lit(min_overlap), lambda _: lit(min_overlap))


def jaccard_at_least(similarity: Fraction) -> OverlapThreshold:
    """Require a Jaccard similarity of at least ``similarity``, using only integer arithmetic."""
    numerator = similarity.numerator
    denominator = similarity.denominator
    return OverlapThreshold(
        lambda a, b: -floor_div(-(a + b) * numerator, numerator + denominator),
        lambda size: -floor_div(-size * numerator, denominator),
    )


def overlapping_pairs(
    sets: DataFrame, required: OverlapThreshold, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with at least ``min_size`` tokens that meet the overlap threshold.

    Output columns are ``small``, ``large``, ``small_size``, ``large_size`` and ``shared``. ``sets``
    is read several times, so it should be materialized.
    """
    with get_shared_folder(sets.sparkSession).scratch() as scratch:
        ranked = _rank_tokens(sets.select("member", "token"), min_size, scratch)
        candidates = materialize(
            _generate_candidate_pairs(_get_prefix_matches(ranked, required), required),
            "proposed",
            scratch,
        )
        return materialize(
            _verify_candidate_pairs(candidates, ranked, required), "overlapping-pairs"
        )


def overlap_networks(
    sets: DataFrame, weights: DataFrame, min_overlap: int
) -> DataFrame:
    """Find connected components of the graph linking sets that share ``min_overlap`` tokens.

    Each linked ``member`` gets the smallest member of its component as ``network``, and the total
    ``weight`` of its ``neighbours``. Edges between high-degree members are not stored in full: their
    token arrays pass through the join, so each edge is verified inline and aggregated directly.
    That yields the sums and one edge per member; a second pass adds an edge between any two
    adjacent components that are not yet merged.
    """
    required = overlap_at_least(min_overlap)
    with get_shared_folder(sets.sparkSession).scratch() as scratch:
        ranked = _rank_tokens(sets.select("member", "token"), 1, scratch)
        high_degree = materialize(
            _get_high_degree_members(ranked, weights, required), "carriers", scratch
        )
        has_high_degree = not high_degree.isEmpty()
        matches = _get_prefix_matches(ranked, required)
        if has_high_degree:
            flags = high_degree.select("member", lit(True).alias("carries"))
            matches = _get_prefix_matches(
                lookup(ranked, flags, ["member"], "left"), required, "carries"
            )
            matches = matches.filter("small_carries IS NULL OR large_carries IS NULL")
        candidates = materialize(
            _generate_candidate_pairs(matches, required), "proposed", scratch
        )
        links = materialize(
            _verify_candidate_pairs(candidates, ranked, required), "links", scratch
        )
        weighted = links
        for side in ("small", "large"):
            weighted = lookup(weighted, weights.toDF(side, f"{side}_weight"), [side])
        edges = links.select("small", "large").toDF("a", "b")
        neighbours = _aggregate_neighbours(weighted)
        if has_high_degree:
            high_degree_stats = _aggregate_neighbours(
                _get_high_degree_edges(ranked, high_degree, min_overlap)
            )
            high_degree_stats = materialize(high_degree_stats, "neighbours", scratch)
            neighbours = neighbours.unionByName(high_degree_stats)
            edges = edges.union(
                _spanning_edges(high_degree_stats, ranked, high_degree, min_overlap)
            )
            edges = materialize(edges, "edges", scratch)
        totals = neighbours.groupBy("member").agg(
            F.sum("neighbours").alias("neighbours")
        )
        networks = connected_components(edges).toDF("member", "network")
        return materialize(networks.join(totals, "member"), "overlap-networks")


def _get_high_degree_members(
    ranked: DataFrame, weights: DataFrame, required: OverlapThreshold
) -> DataFrame:
    """Return members with a hot prefix token and at most ``MAX_CARRIED`` tokens, rarest first."""
    is_hot_token = _in_prefix(required, "large") & (-col("rarity") > MEMBERS_PER_TILE)
    is_eligible = bool_or(is_hot_token) & (count("*") <= MAX_CARRIED)
    members = ranked.groupBy("member").agg(is_eligible.alias("chosen")).filter("chosen")
    sorted_tokens = sort_array(collect_list(struct("from_end", "token")), asc=False)[
        "token"
    ]
    by_member = lookup(ranked, members, ["member"], "left_semi").groupBy("member")
    return by_member.agg(sorted_tokens.alias("tokens")).join(weights, "member")


def _get_high_degree_edges(
    ranked: DataFrame, high_degree: DataFrame, min_overlap: int, predicate: str = "true"
) -> DataFrame:
    """Return edges between high-degree members, deduplicated by their first shared tokens."""
    extra_cols = [name for name in high_degree.columns if name != "member"]
    matches = _get_prefix_matches(
        lookup(ranked, high_degree, ["member"]),
        overlap_at_least(min_overlap),
        *extra_cols,
    )

    def is_first_valid_match(shared: Column) -> Column:
        first, second = get(shared, 0), get(shared, 1)
        return (F.size(shared) >= min_overlap) & col("token").isin(
            first, xxhash64(first, second)
        )

    is_edge = let(array_intersect("small_tokens", "large_tokens"), is_first_valid_match)
    return matches.filter(predicate).filter(is_edge)


def _aggregate_neighbours(links: DataFrame) -> DataFrame:
    """Return each member's total neighbour weight and its ``smallest`` neighbour."""
    both_directions = expr(
        "stack(2, small, large, large_weight, large, small, small_weight)"
    )
    by_member = links.select(
        both_directions.alias("member", "other", "weight")
    ).groupBy("member")
    return by_member.agg(
        F.sum("weight").alias("neighbours"), F.min("other").alias("smallest")
    )


def _spanning_edges(
    neighbours: DataFrame, ranked: DataFrame, high_degree: DataFrame, min_overlap: int
) -> DataFrame:
    seed_edges = neighbours.select("member", "smallest").toDF("a", "b")
    with_component = high_degree.join(
        connected_components(seed_edges).toDF("member", "part"), "member"
    )
    cross_edges = _get_high_degree_edges(
        ranked, with_component, min_overlap, "small_part != large_part"
    )
    return seed_edges.union(cross_edges.select("small_part", "large_part").distinct())


def _rank_tokens(sets: DataFrame, min_size: int, scratch: Folder) -> DataFrame:
    """Rank each set's non-unique tokens as ``from_end``, where 1 is the most frequent."""
    sizes = (
        sets.groupBy("member")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    token_rarity = (
        sets.groupBy("token")
        .agg((-count("*")).alias("rarity"))
        .filter(col("rarity") < -1)
    )
    shared_tokens = lookup(lookup(sets, token_rarity, ["token"]), sizes, ["member"])
    shared_tokens = materialize(shared_tokens, "sharable", scratch)
    ranked = with_row_number(shared_tokens, ["member"], ["rarity", "token"], "from_end")
    return materialize(ranked, "ranked", scratch)


def _in_prefix(required: OverlapThreshold, side: str) -> Column:
    """Check whether the token can be the first shared token of a set on the given ``side``."""
    size = col("size")
    min_overlap = (
        required.of_pair(size, size) if side == "small" else required.with_any(size)
    )
    return col("from_end") >= min_overlap


def _is_deferred(required: OverlapThreshold) -> Column:
    needs_multiple_tokens = required.with_any(col("size")) > 1
    return needs_multiple_tokens & (-col("rarity") > CROWD_PER_TOKEN * col("from_end"))


def _get_prefix_matches(
    ranked: DataFrame, required: OverlapThreshold, *extra_cols: str
) -> DataFrame:
    """Return prefix matches, marked ``counted`` if neither set defers the token."""
    single_matches = _join_on_prefix_tokens(
        ranked.withColumn("defers", _is_deferred(required)), required, extra_cols
    )
    matches = single_matches.withColumn(
        "counted", ~col("small_defers") & ~col("large_defers")
    )
    deferred = ranked.filter(_is_deferred(required) & _in_prefix(required, "large"))
    if deferred.isEmpty():
        return matches
    composite_matches = _join_on_prefix_tokens(
        _with_second_tokens(deferred, ranked, required), required, extra_cols
    )
    return matches.unionByName(composite_matches.withColumn("counted", lit(False)))


def _with_second_tokens(
    deferred: DataFrame, ranked: DataFrame, required: OverlapThreshold
) -> DataFrame:
    """Build composite join keys from each deferred token and every possible second shared token."""
    later_ranks = sequence(required.with_any(col("size")) - 1, col("from_end") - 1)
    second_tokens = ranked.select(
        "member", col("from_end").alias("at"), col("token").alias("second")
    )
    token_pairs = lookup(
        deferred.withColumn("at", explode(later_ranks)), second_tokens, ["member", "at"]
    )
    return token_pairs.withColumns(
        {"token": xxhash64("token", "second"), "defers": lit(False)}
    )


def _join_on_prefix_tokens(
    tokens: DataFrame, required: OverlapThreshold, extra_cols: Sequence[str]
) -> DataFrame:
    """Run a salted self-join on prefix tokens, skipping tokens that both sets defer.

    ``left`` is an upper bound on the pair's overlap from that token onwards.
    """
    side_cols = ["size", "from_end", "defers", *extra_cols]
    small, large = (
        tokens.filter(_in_prefix(required, side)).select(
            "token",
            col("member").alias(side),
            *(col(name).alias(f"{side}_{name}") for name in side_cols),
        )
        for side in ("small", "large")
    )
    join_keys = ["token", "small_defers"]
    salt_counts = small.groupBy(*join_keys).agg(
        ceil(count("*") / MEMBERS_PER_TILE).alias("tiles")
    )
    salt = pmod(xxhash64("small"), "tiles")
    salted_small = (
        lookup(small, salt_counts, join_keys).withColumn("tile", salt).drop("tiles")
    )
    replicated_large = (
        lookup(large, salt_counts, ["token"])
        .filter(~(col("small_defers") & col("large_defers")))
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    )
    small_size = col("small_size")
    large_size = col("large_size")
    tie_breaker = (small_size == large_size) & (col("small") < col("large"))
    return (
        salted_small.join(replicated_large, [*join_keys, "tile"])
        .filter((small_size < large_size) | tie_breaker)
        .filter(small_size >= required.of_pair(small_size, large_size))
        .withColumn("left", least("small_from_end", "large_from_end"))
    )


def _generate_candidate_pairs(
    matches: DataFrame, required: OverlapThreshold
) -> DataFrame:
    """Return pairs that can still meet the threshold, with their partial overlap as ``shared``."""
    # Every shared token before the last counted one was counted too.
    counted_bound = count_if("counted") + F.min(when(col("counted"), col("left"))) - 1
    upper_bound = coalesce(counted_bound, F.max("left"))
    return (
        matches.groupBy(*_PAIR_COLUMNS)
        .agg(count_if("counted").alias("shared"), upper_bound.alias("at_most"))
        .filter(
            col("at_most") >= required.of_pair(col("small_size"), col("large_size"))
        )
        .drop("at_most")
    )


def _verify_candidate_pairs(
    candidates: DataFrame, ranked: DataFrame, required: OverlapThreshold
) -> DataFrame:
    """Add shared suffix and deferred tokens to the overlap, then filter by the threshold."""

    def select_tokens(side: str, condition: Column) -> DataFrame:
        return ranked.filter(condition).select(col("member").alias(side), "token")

    def find_matches(
        side: str, probe_filter: Column, other_side: str, other_filter: Column
    ) -> DataFrame:
        probes = lookup(candidates, select_tokens(side, probe_filter), [side])
        matches = lookup(
            probes,
            select_tokens(other_side, other_filter),
            [other_side, "token"],
            "left_semi",
        )
        return matches.select(*_PAIR_COLUMNS, lit(1).alias("shared"))

    counted_in_small = _in_prefix(required, "small") & ~_is_deferred(required)
    counted_in_large = _in_prefix(required, "large") & ~_is_deferred(required)
    return (
        candidates.unionByName(
            find_matches("small", ~counted_in_small, "large", lit(True))
        )
        .unionByName(
            find_matches("large", ~counted_in_large, "small", counted_in_small)
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= required.of_pair(col("small_size"), col("large_size")))
    )


def group_equivalent_members(
    sets: DataFrame, min_shared: int, same_size: bool = False
) -> DataFrame:
    """Group members whose sets are identical, ignoring tokens unique to one member.

    Each member with at least ``min_shared`` non-unique tokens gets their count as ``shared``, its
    group's smallest member as the representative ``leader`` and the group size as ``headcount``.
    With ``same_size``, the full set ``size`` must match too. Tokens are compared by a 128-bit
    checksum.
    """
    token_counts = sets.groupBy("token").count().filter(col("count") > 1)
    token = when(col("count").isNotNull(), col("token"))
    fingerprint = {
        "shared": count(token),
        "low": checksum(token, 0),
        "high": checksum(token, 1),
    }
    if same_size:
        fingerprint["size"] = count("*")
    members = (
        lookup(sets, token_counts, ["token"], "left" if same_size else "inner")
        .groupBy("member")
        .agg(*(value.alias(name) for name, value in fingerprint.items()))
        .filter(col("shared") >= min_shared)
    )
    with get_shared_folder(sets.sparkSession).scratch() as scratch:
        members = materialize(members, "checksums", scratch)
        groups = members.groupBy(*fingerprint).agg(
            F.min("member").alias("leader"), count("*").alias("headcount")
        )
        return materialize(
            lookup(members, groups, list(fingerprint)).drop("low", "high"), "twins"
        )


def get_representative_sets(sets: DataFrame, member_groups: DataFrame) -> DataFrame:
    representatives = member_groups.filter(col("member") == col("leader"))
    return materialize(
        lookup(sets, representatives, ["member"], "left_semi"), "leader-sets"
    )


def expand_representative_pairs(
    pairs: DataFrame, member_groups: DataFrame
) -> DataFrame:
    """Expand pairs of representatives, including self-pairs, to all pairs of their group members.

    One side is salted so that no single task generates all the pairs of a large group.
    """
    small = member_groups.selectExpr("leader AS small_leader", "member AS small")
    representative_pairs = pairs.withColumnsRenamed(
        {"small": "small_leader", "large": "large_leader"}
    )
    num_salts = ceil(col("headcount") / MEMBERS_PER_TILE)
    large = member_groups.select(
        col("leader").alias("large_leader"),
        col("member").alias("large"),
        pmod(xxhash64("member"), num_salts).alias("tile"),
    )
    salted_pairs = lookup(
        representative_pairs,
        large.select("large_leader", "tile").distinct(),
        ["large_leader"],
    )
    return (
        lookup(
            lookup(salted_pairs, small, ["small_leader"]),
            large,
            ["large_leader", "tile"],
        )
        .filter("small_leader != large_leader OR small < large")
        .select(*pairs.columns)
    )


def get_shared_tokens(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per pair and shared ``token``, including the token's other columns."""
    small, large = (
        sets.withColumnRenamed("member", side) for side in ("small", "large")
    )
    return lookup(
        lookup(pairs, small, ["small"]), large, ["large", "token"], "left_semi"
    )
