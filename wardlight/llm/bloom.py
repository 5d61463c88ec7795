"""A Bloom filter made of built-in functions, to thin out a scan before it is shuffled for an exact join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import named

MAX_FILTER_BYTES = 16 << 20

_BITS_PER_KEY = 6
_WORDS_PER_PAGE = 1024


def _get_word_and_mask(key: Column, words: int) -> tuple[Column, Column]:
    """The 64-bit word that holds a key, and the key's bits in it. One lookup then answers a probe."""
    hashed = F.xxhash64(key)
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_bit_index(hashed, n)
        )
        for n in range(_BITS_PER_KEY)
    )
    word = F.shiftrightunsigned(hashed, 6 * _BITS_PER_KEY) % words
    return word.cast("int"), reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _extract_bit_index(hashed: Column, group: int) -> Column:
    return F.shiftrightunsigned(hashed, 6 * group).bitwiseAND(63).cast("int")


def might_contain(
    keys: DataFrame, probe: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """True wherever `probe` is a value of the one column of `keys`, which has the same type, and seldom elsewhere.

    The keys are counted first. They get eight bytes each as far as `max_bytes` allows, at which about one in ten
    thousand other values passes. If not even one byte is left for each, nothing is sent and everything passes.
    """
    count = keys.count()
    if count > max_bytes:
        return F.lit(True)
    if not count:
        return F.lit(False)
    words = min(count, -(-max_bytes // 8))
    blank = keys.sparkSession.range(words).selectExpr("int(id) AS word", "0L AS bits")
    filled = blank.union(
        keys.toDF("key").select(*_get_word_and_mask(F.col("key"), words))
    )
    pages = (
        filled.groupBy("word")
        .agg(*named(bits="bit_or(bits)"))
        .groupBy(*named(page=f"word div {_WORDS_PER_PAGE}"))
        .agg(*named(bits="sort_array(collect_list(struct(word, bits))).bits"))
    )
    table = pages.selectExpr(
        "flatten(sort_array(collect_list(struct(page, bits))).bits)"
    ).scalar()
    word, mask = _get_word_and_mask(probe, words)
    return F.bitwise_not(F.get(table, word)).bitwiseAND(mask) == 0
