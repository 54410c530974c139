"""Equi-joins that stay balanced when one key holds a large share of the rows.

A partner account can own a tenth (or more) of all loans. Joining loans to
borrowers on such a key sends all of its rows to one task. ``skew_safe_join``
finds the hot keys of the large side, spreads each over several tasks with a
salt, and copies the small side's rows for those keys once per salt.

The salt hashes the row's values together with the index of the input
partition it was read in, so exact copies of one row, which are spread over
the input, are spread over the salts too. The partition index of a file scan
or a shuffle is fixed for the whole execution, so a retried task assigns the
same salts; and a row's join result does not depend on its salt anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def hot_keys(big: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Keys holding more rows than an average shuffle partition, with a salt count for each.

    At most ``spark.sql.shuffle.partitions`` keys can qualify, so the result is
    small enough to broadcast by construction.
    """
    parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if weight else F.lit(1)
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(w).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_t")).scalar()
    return counts.where(F.col("_n") * F.lit(parts) > total).select(
        key, F.least(F.lit(parts), F.ceil(F.col("_n") * F.lit(parts) / total)).cast("int").alias("_salts"))


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``big.join(small, key, how)`` with the same rows, balanced over hot keys (inner or left)."""
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins keep their meaning under salting")
    hot = F.broadcast(hot_keys(big, key))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in big.columns]), F.col("_salts"))
    salted_big = big.join(hot, on=key, how="left") \
        .withColumn("_salt", F.when(F.col("_salts").isNotNull(), salt).otherwise(F.lit(0)).cast("long")) \
        .drop("_salts")
    salted_small = small.join(hot, on=key, how="left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                      F.coalesce(F.col("_salts"), F.lit(1)).cast("long") - 1))).drop("_salts")
    return salted_big.join(salted_small, on=[key, "_salt"], how=how).drop("_salt")
