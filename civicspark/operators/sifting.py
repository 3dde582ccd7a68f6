"""Bloom filtering to avoid shuffling rows that cannot match in a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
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

_BLOOM_FILTER_WORDS = 1_000_000


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other_df`` and rows that definitely do not.

    Each key in ``other_df`` sets three bits in one of the Bloom filter's million words, and only those words are
    broadcast. The false positive rate climbs beyond roughly ten million keys, and the possible matches always need
    an exact join. Keys are compared using the column types of ``df``.
    """
    key_hash = xxhash64(*join_keys)
    one = lit(1).cast("bigint")
    bit_a, bit_b, bit_c = (
        call_function("shiftleft", one, shiftright(key_hash, shift).cast("int"))
        for shift in (40, 46, 52)
    )
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
    cast_keys_df = other_df.select(
        *(
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in join_keys
        )
    )
    bloom_filter_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)
