"""Skew-tolerant joins of a corpus to a lookup table, where one key may have a third of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import fits_broadcast, materialize

SALT_ROWS = 10_000
# Salt only the most frequent keys to bound the size of their broadcast. Any other key accounts for
# less than 1 / _SALTED_KEYS of the rows.
_SALTED_KEYS = 100_000


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on `key`, spreading hot keys across tasks.

    `lookup` is materialized, then broadcast if its measured size is small enough. Otherwise each
    hot key is salted into groups of about `SALT_ROWS` rows by hashing the `salt_by` column, and its
    lookup rows are replicated for each salt. Salting takes an extra scan of `rows` to count keys.
    As in any join, null keys never match.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)

    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / SALT_ROWS).alias("_salts")
    )
    hot_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"), key)
        .limit(_SALTED_KEYS)
    )
    hot_keys = F.broadcast(materialize(hot_keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(salt_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    rows = rows.join(hot_keys, key, "left").withColumn("_salt", row_salt).drop("_salts")
    lookup = (
        lookup.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return rows.join(lookup, [key, "_salt"], how).drop("_salt")
