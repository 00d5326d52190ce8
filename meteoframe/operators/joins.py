"""Joins against lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the table that preselects rows, at most: some 50 MB in memory.
WORDS = 2 ** 20


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str = "station_id") -> DataFrame:
    """Keep rows whose key equals some id; repeated ids never duplicate rows.

    Spark chooses the join by the sizes it finds: a broadcast of a short list,
    a shuffle with split partitions beyond that.
    """
    return df.join(ids.select(key), key, "left_semi")


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key``, a 64-bit hash, is among ``keys``, and a few others.

    Join a large table with the result instead of the table itself, so that rows without a match aren't shuffled.  ``keys`` are
    marked in a table of bits, which stays small enough to broadcast however many there are; then more of the other rows remain.
    """
    word, bit = F.shiftright(key, 6).bitwiseAND(F.lit(WORDS - 1)), F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    marked = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(marked), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
            .select(*[rows[c] for c in rows.columns]))
