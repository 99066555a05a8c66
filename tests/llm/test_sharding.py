from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from clicksieve.llm import sharding
from clicksieve.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs
from tests.support import rows

NUM_KEYS = 40_000


def count_shard_moves(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> Counter:
    shard_cols = shard_for_key(col("id"), old_layout).alias("old"), shard_for_key(
        col("id"), new_layout
    ).alias("new")
    counts = rows(spark.range(NUM_KEYS).groupBy(*shard_cols).count())
    return Counter({(old, new): count for old, new, count in counts})


def test_key_distribution_is_proportional_to_shard_weights(spark):
    layout = [
        replace(shard, weight=shard.number % 4) for shard in build_uniform_layout(11)
    ]
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, layout, layout).items()
    }
    assert shares == pytest.approx(
        {s.number: s.weight / 15 for s in layout if s.weight}, rel=0.07
    )


def test_adding_region_moves_keys_only_to_new_region(spark):
    moves = count_shard_moves(spark, build_uniform_layout(16), build_uniform_layout(17))
    assert {new for old, new in moves if old != new} == {16}
    assert sum(moves[old, 16] for old in range(16)) == pytest.approx(
        NUM_KEYS / 17, rel=0.07
    )


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    layout = build_uniform_layout(16)
    reweighted = [
        replace(shard, weight={4: 0, 5: 2}.get(shard.number, 1)) for shard in layout
    ]
    moves = {
        (old, new)
        for old, new in count_shard_moves(spark, layout, reweighted[::-1])
        if old != new
    }
    assert moves == {(4, 5), (4, 6), (4, 7), (6, 5), (7, 5)}


def test_slots_are_contiguous_and_sorted_within_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "PIECES", 12)
    records = [(n, "same") for n in range(200)] + EDGE_CASE_ROWS
    sharded_docs = assign_shards(make_docs(spark, records), build_uniform_layout(3))
    write_shards(sharded_docs, str(tmp_path / "shards"), rows_per_file=25)
    slots_by_shard = defaultdict(list)
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert (
            slots == list(range(slots[0], slots[0] + len(slots))) and slots[0] % 25 == 0
        )
        slots_by_shard[file.parent.name] += slots
    assert sorted(slots_by_shard) == ["shard=0", "shard=1", "shard=2"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == len(records)


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b")] * 2, [Shard(0, "a", "b", -1)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)
