"""A Bloom filter stored as a table, so its size is not limited by the memory of a single machine.

Each key sets a few bits in one 64-bit word, and each word is a row. Building the filter is a ``bit_or`` per word,
and probing it is a join on the word index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lauter.operators.skew import join_lookup
from lauter.tables.layout import Layout
from lauter.tables.table import Table

# Two bytes per key, for a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def write_bloom_filter(df: DataFrame, key: str, table: Table) -> None:
    """Overwrite ``table`` with a Bloom filter built from the ``key`` column."""
    word_count = df.agg(approx_count_distinct(key)).first()[0] // _KEYS_PER_WORD + 1
    words = df.groupBy(_word(key, word_count).alias("_word")).agg(
        bit_or(_bits(key)).alias("_bits")
    )
    table.replace(words, Layout.of(words), {"word_count": word_count})


def probe_bloom_filter(df: DataFrame, key: str, table: Table, into: str) -> DataFrame:
    """Add a column ``into`` that is true if the filter might contain the key. There are no false negatives."""
    probes = df.withColumn("_word", _word(key, table.properties["word_count"]))
    missing_bits = _bits(key).bitwiseAND(bitwise_not("_bits"))
    joined = join_lookup(probes, table.read(), "_word", "left")
    return joined.select(*df.columns, missing_bits.eqNullSafe(0).alias(into))


def _word(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bits(key: str) -> Column:
    # A bit position within a word takes six bits, so one hash supplies all positions.
    digest = xxhash64(lit("bits"), key)
    positions = [
        shiftright(digest, 6 * index).bitwiseAND(63) for index in range(_BITS_PER_KEY)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
