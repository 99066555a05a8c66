"""A compact Bloom filter of listed IPs, for ad servers to hold in memory.

This is a blocked Bloom filter: each IP sets a few bits in one 64-bit word, so a membership test
takes one lookup. It has no false negatives and a false positive rate of about 0.1%. The words
are stored in shards, which are built and probed with shuffles like any other table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from clicksieve.functions.columns import bit_mask
from clicksieve.functions.times import floor_div

BITS_PER_ADDRESS = 24
NUM_HASHES = 8
WORDS_PER_SHARD = 2**15


def build_filter(listed_ips: DataFrame) -> DataFrame:
    """Build a Bloom filter over the ``ip`` column, as ``(n_words, shard, words)`` rows."""
    ips = listed_ips.select("ip").distinct()
    n_words = max(ips.count() * BITS_PER_ADDRESS // 64, 64)
    masks = ips.select(
        _word_index(lit(n_words)).alias("word_no"), _bit_mask().alias("word")
    )
    zero_words = listed_ips.sparkSession.range(n_words).select("id", lit(0))
    words = masks.union(zero_words).groupBy("word_no").agg(bit_or("word").alias("word"))
    return (
        words.groupBy(floor_div(col("word_no"), WORDS_PER_SHARD).alias("shard"))
        .agg(sort_array(collect_list(struct("word_no", "word")))["word"].alias("words"))
        .select(lit(n_words).cast("long").alias("n_words"), "shard", "words")
    )


def probe_filter(ips: DataFrame, shards: DataFrame) -> DataFrame:
    """Add the membership test result, ``maybe_listed``, to a DataFrame with one row per ``ip``."""
    words = shards.select(
        "shard", posexplode("words").alias("position", "word")
    ).select(
        (col("shard") * WORDS_PER_SHARD + col("position")).alias("word_no"), "word"
    )
    probes = ips.withColumns(
        {
            "word_no": _word_index(shards.agg(F.max("n_words")).scalar()),
            "bits": _bit_mask(),
        }
    )
    all_bits_set = col("word").bitwiseAND(col("bits")) == col("bits")
    return probes.join(words, "word_no").select(
        *ips.columns, all_bits_set.alias("maybe_listed")
    )


def _word_index(n_words: Column) -> Column:
    return pmod(xxhash64("ip"), n_words)


def _bit_mask() -> Column:
    """Return an IP's bit mask. Each 6-bit slice of a second hash selects one bit position."""
    ip_hash = xxhash64(lit("bits"), "ip")
    bits = (
        bit_mask(shiftright(ip_hash, 6 * i).bitwiseAND(63)) for i in range(NUM_HASHES)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
