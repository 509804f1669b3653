"""HyperLogLog sketches and Bloom filters of event ids, stored as tables so they need not fit on one machine."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14

# Five ids per 64-bit word, with five bits each, give a false positive rate of about 1%.
_IDS_PER_WORD = 5
_BITS_PER_ID = 5


def build_id_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count, including duplicates, and a HyperLogLog sketch of ids per feed and run."""
    return events.groupBy("feed_id", "run_id").agg(
        count("*").alias("copies"),
        hll_sketch_agg("event_id", _SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_ids_per_feed(sketches: DataFrame) -> DataFrame:
    """Merge `build_id_sketches` output into a total event count and approximate distinct id count per feed."""
    return sketches.groupBy("feed_id").agg(
        F.sum("copies").alias("copies"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def bloom_word_count(id_count: int) -> int:
    """Return the number of 64-bit words a Bloom filter needs for ``id_count`` ids."""
    return max(1, math.ceil(id_count / _IDS_PER_WORD))


def id_filter(
    df: DataFrame, word_count: int, key: Column | str = "event_id"
) -> DataFrame:
    """Build a blocked Bloom filter of the ids, with one row per word. All bits of an id are in the same word."""
    return build_bloom_words(
        df.withColumn("word_no", bloom_word_no(word_count, key)), key
    )


def build_bloom_words(df: DataFrame, key: Column | str = "event_id") -> DataFrame:
    """Like `id_filter`, for rows that already have a ``word_no`` column from `bloom_word_no`."""
    return df.groupBy("word_no").agg(bit_or(_id_bitmask(key)).alias("bits"))


def with_bloom_match(
    df: DataFrame,
    bloom_filter: DataFrame,
    word_count: int,
    output_col: str,
    key: Column | str = "event_id",
) -> DataFrame:
    """Add ``output_col``, which is false only if the id is definitely not in the `id_filter` output."""
    joined = df.withColumn("word_no", bloom_word_no(word_count, key)).join(
        bloom_filter, "word_no", "left"
    )
    return joined.select(*df.columns, bloom_might_contain(key).alias(output_col))


def bloom_word_no(word_count: int, key: Column | str = "event_id") -> Column:
    return pmod(xxhash64(key), lit(word_count))


def bloom_might_contain(key: Column | str = "event_id") -> Column:
    """Check whether all bits for the row's id are set in the ``bits`` column."""
    return col("bits").bitwiseAND(_id_bitmask(key)).eqNullSafe(_id_bitmask(key))


def _id_bitmask(key: Column | str) -> Column:
    digest = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_ID)
    )
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
