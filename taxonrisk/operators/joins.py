"""Salted joins and Bloom filters for data with skewed join keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from taxonrisk.runtime import estimate_input_bytes, get_parallelism

# Inputs up to this size on disk fit in a single task, so they never need salting.
SALT_ABOVE_BYTES = 2 << 20

BROADCAST_FILE_BYTES = 4 << 20

# Maximum number of 64-bit words in the :func:`bloom_semi_join` bitmap, regardless of input size.
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class Salt:
    """Salt bucket counts per hot key hash (``ways``) and the columns to salt on (``by``)."""

    ways: Mapping[int, int]
    by: Sequence[str]

    def ways_of(self, key_hash: Column) -> Column:
        hashes = [lit(value).cast("long") for value in self.ways]
        bucket_counts = map_from_arrays(array(*hashes), lit(list(self.ways.values())))
        return when(key_hash.isin(hashes), bucket_counts[key_hash]).otherwise(1)


def find_salt(rows: DataFrame, key: str, by: Sequence[str]) -> Salt | None:
    """Compute a salt for keys, including null, that exceed a quarter of an average task's rows.

    Buckets are allocated in proportion to exact key counts, so all hot keys together use fewer
    than eight buckets per task, and other keys add no overhead.
    """
    if not by or estimate_input_bytes(rows) <= SALT_ABOVE_BYTES:
        return None
    target_buckets = 4 * get_parallelism(rows.sparkSession)
    counts = rows.select(xxhash64(key).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(target_buckets + 1).collect())
    bucket_size = max(top_counts.pop(None, 0) / target_buckets, 1)
    bucket_counts = {
        key_hash: math.ceil(n / bucket_size)
        for key_hash, n in top_counts.items()
        if n > bucket_size
    }
    return Salt(bucket_counts, by) if bucket_counts else None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    salt: Salt | None = None,
) -> DataFrame:
    """Join ``rows`` on ``key`` to a ``lookup`` table that has few rows per key.

    With a ``salt``, each hot key is spread across buckets and its lookup rows are replicated to
    all of them. The lookup table is broadcast only if Spark estimates it to be small.

    Including the key hash in the join condition makes sorting cheap and forces a separate shuffle
    for a table just aggregated by ``key``. AQE needs that shuffle to split any remaining skew.
    """
    lookup = lookup.withColumnRenamed(key, "_table_key")
    key_hash = xxhash64(key)
    lookup_hash = xxhash64("_table_key")
    if salt:
        key_hash = key_hash.bitwiseXOR(pmod(xxhash64(*salt.by), salt.ways_of(key_hash)))
        salt_values = sequence(lit(0), salt.ways_of(lookup_hash) - 1)
        lookup = lookup.withColumn("_share", explode(salt_values))
        lookup_hash = lookup_hash.bitwiseXOR(col("_share"))
    join_condition = (key_hash == lookup_hash) & (col(key) == col("_table_key"))
    return rows.join(lookup, join_condition, how).drop("_table_key", "_share")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table's files are small enough to broadcast."""
    return estimate_input_bytes(df) <= BROADCAST_FILE_BYTES


def bloom_semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose ``key`` may be in ``wanted``, without shuffling ``rows``.

    The keys of ``wanted`` are hashed into a fixed-size Bloom filter, which is broadcast. False
    positives increase as it fills, so use this only to prefilter the input of an exact join.
    There are no false negatives.
    """
    return _join_bitmap(rows, wanted, key, "left_semi")


def bloom_anti_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return exactly the ``rows`` that :func:`bloom_semi_join` filters out."""
    return _join_bitmap(rows, wanted, key, "left_anti")


def flag_probably_in(
    rows: DataFrame, wanted: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column marking the ``rows`` that :func:`bloom_semi_join` keeps."""
    flagged = _join_bitmap(rows, wanted, key, "left").withColumn(
        flag, isnotnull("_word")
    )
    return flagged.drop("_word", "_bits")


def _join_bitmap(rows: DataFrame, wanted: DataFrame, key: str, how: str) -> DataFrame:
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, how)
