"""A Bloom filter of hosts, stored as a regular table so it never has to fit on one machine.

Each host sets a few bits in a single 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters"). Building the filter is therefore an aggregation by word index, and
probing it is a join on word index. The table has one row per *page* of consecutive ``words``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from burstwatch.functions.times import bin_index

# 20 bits per host and 7 hashes give a false positive rate of about 0.2%.
_BITS_PER_HOST = 20
_NUM_HASHES = 7
_WORDS_PER_PAGE = 4096


def build_bloom_filter(hosts: DataFrame) -> DataFrame:
    """Build a Bloom filter of the distinct ``ip`` values, using 2.5 bytes per host."""
    word_count = hosts.count() * _BITS_PER_HOST // 64 + 1
    zero_words = (
        hosts.sparkSession.range(word_count).toDF("word").withColumn("bits", lit(0))
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))
    return (
        hosts.select(
            _host_word_index(word_count).alias("word"), _host_bitmask().alias("bits")
        )
        .unionByName(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(bin_index("word", _WORDS_PER_PAGE).alias("page"))
        .agg(sorted_words["bits"].alias("words"))
    )


def probe_bloom_filter(hosts: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_member``, which has rare false positives and no false negatives.

    Expects one row per host.
    """
    word_count = bloom_filter.agg(F.sum(size("words"))).first()[0]
    words = bloom_filter.select(
        "page", posexplode("words").alias("index", "_bits")
    ).select((col("page") * _WORDS_PER_PAGE + col("index")).alias("_word"), "_bits")
    mask = _host_bitmask()
    return (
        hosts.withColumn("_word", _host_word_index(word_count))
        .join(words, "_word")
        .select(
            *hosts.columns,
            (col("_bits").bitwiseAND(mask) == mask).alias("maybe_member"),
        )
    )


def _host_word_index(word_count: int) -> Column:
    return pmod(xxhash64("ip"), lit(word_count))


def _host_bitmask() -> Column:
    digest = xxhash64("ip", lit(1))
    positions = (
        shiftrightunsigned(digest, 6 * i).bitwiseAND(63) for i in range(_NUM_HASHES)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
