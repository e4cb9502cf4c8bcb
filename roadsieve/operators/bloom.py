"""A Bloom filter backed by a table, so it can be built, stored and probed in parallel at any size.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one block, a row of eight
64-bit words, and sets one bit in each word. Probing therefore takes a single equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roadsieve.functions.quoting import identifier
from roadsieve.operators.skew import skew_join

# 16 bits per key gives a false-positive rate of about 0.1%.
BITS_PER_KEY = 16

_WORDS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)

SCHEMA = ", ".join(f"{name} bigint" for name in ("_block", *_WORDS, "blocks"))


def _block_sql(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({identifier(key)}), {num_blocks:d}L)"


def _bits_sql(key: str) -> dict[str, str]:
    """Return SQL for the key's bit mask in each word. Each uses six bits of a hash independent of the block hash."""
    hash_sql = f"xxhash64({identifier(key)}, 1)"
    return {
        word: f"shiftleft(1L, cast(shiftright({hash_sql}, {6 * i}) & 63 AS int))"
        for i, word in enumerate(_WORDS)
    }


def build_bloom_filter(df: DataFrame, key: str, expected_keys: int) -> DataFrame:
    """Build a Bloom filter on ``key``. Exceeding ``expected_keys`` adds false positives, but never false negatives."""
    num_blocks = max(2, -(-expected_keys * BITS_PER_KEY // _BLOCK_BITS))
    return (
        df.groupBy(expr(f"{_block_sql(key, num_blocks)} AS _block"))
        .agg(
            *(
                expr(f"bit_or({mask}) AS {word}")
                for word, mask in _bits_sql(key).items()
            )
        )
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely absent, else true. The key type must match the filter's."""
    first_row = bloom_filter.select("blocks").first()
    if first_row is None:
        return df.withColumn(output_col, lit(False))
    keyed_df = df.withColumn("_block", expr(_block_sql(key, first_row.blocks)))
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _bits_sql(key).items()
    )
    joined_df = skew_join(keyed_df, bloom_filter.drop("blocks"), ["_block"], "left")
    return joined_df.select(
        *df.columns, expr(f"coalesce({all_bits_set}, false)").alias(output_col)
    )
