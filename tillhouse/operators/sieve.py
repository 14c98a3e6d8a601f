"""Bloom filtering to reduce the large side of a join before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_WORD = 4
# Maximum size of the broadcast filter, in rows of (word index, bitmask).
MOST_WORDS = 1 << 22


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key exists in `lookup`, with a false positive rate of about 1%.

    The Bloom filter sets three bits in one 64-bit word per key. Its size is capped at about 16
    million keys. Beyond that, false positives increase, but the downstream join still removes them.
    """
    key_hash = xxhash64(key)
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, MOST_WORDS)

    def build_mask(hash_index: int) -> Column:
        position = shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    word_index = pmod(shiftright(key_hash, 18), num_words)
    mask = build_mask(0).bitwiseOR(build_mask(1)).bitwiseOR(build_mask(2))
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
