"""Find strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    explode,
    expr,
    length,
    lit,
    xxhash64,
    zeroifnull,
)

from roadsieve.functions.quoting import identifier


def stand_in(column: str) -> Column:
    """Return a bounded-length key for equality checks: the value itself if under 64 bytes, otherwise its SHA-256."""
    quoted = identifier(column)
    return expr(f"if(octet_length({quoted}) < 64, {quoted}, sha2({quoted}, 256))")


def one_edit_keys(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """Emit blocking keys ``(position, rest)`` per unique ``id_col``. Two strings share a key iff one edit apart.

    A key represents "``rest``, with an optional wildcard character at ``position``". Keys that delete one of a
    string's characters match its substitutions, and keys that leave it intact match its insertions. A string of
    n code points therefore has 2n + 1 keys.

    ``rest`` is a 128-bit hash: the XOR of each character hashed with its offset, measured from the start if it
    precedes the position and from the end otherwise. A running XOR yields all keys of a string in linear time.
    """
    chars_df = df.selectExpr(
        identifier(id_col),
        f"array_append(split({identifier(column)}, ''), '') AS characters",
    ).selectExpr(
        identifier(id_col),
        "size(characters) AS length",
        "posexplode(characters) AS (position, character)",
    )
    window = Window.partitionBy(identifier(id_col)).orderBy("position")
    prefix_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    intact_hashes, deletion_hashes = [], []
    for seed in range(2):
        hash_from_start = xxhash64(lit(seed), "position", "character")
        hash_from_end = xxhash64(
            lit(seed), col("position") - col("length"), "character"
        )
        intact_hash = (
            bit_xor(hash_from_end)
            .over(full_window)
            .bitwiseXOR(
                zeroifnull(
                    bit_xor(hash_from_start.bitwiseXOR(hash_from_end)).over(
                        prefix_window
                    )
                )
            )
        )
        intact_hashes.append(intact_hash)
        deletion_hashes.append(intact_hash.bitwiseXOR(hash_from_end))
    keys = F.slice(
        array(array(*intact_hashes), array(*deletion_hashes)),
        1,
        1 + length("character"),
    )
    return chars_df.withColumn("keys", keys).select(
        identifier(id_col), "position", explode("keys").alias("rest")
    )
