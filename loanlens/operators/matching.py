"""Comparing two tables row by row."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups of rows whose digests are compared; only groups that differ are compared row by row.
GROUPS = 1024


class Matches(NamedTuple):
    """Rows of the left and the right table, and how many of them are equal pairs."""

    left: int
    right: int
    equal: int


def _digest(columns: list[str], seed: int) -> Column:
    # Hashes pass over NULLs, so which columns are NULL is hashed too.
    return F.xxhash64(F.lit(seed), *[F.col(c).isNull() for c in columns], *columns)


def match_rows(left: DataFrame, right: DataFrame) -> Matches:
    """Match each row of ``left`` with at most one equal row of ``right``; NULL equals only NULL.

    Rows fall into groups by a hash. Where both tables have as many rows in a group and
    two independent 64-bit digests add up to the same, the rows are the same. The rows of
    all other groups are matched by their values, so only those are shuffled.
    """
    columns = left.columns
    both = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    both = both.withColumn("_group", F.pmod(F.hash(*columns), F.lit(GROUPS)))
    sums = [F.sum(_digest(columns, seed).cast("decimal(20,0)") * F.col("_side")).alias(f"d{seed}") for seed in (1, 2)]
    found = both.groupBy("_group").agg(
        F.count_if(F.col("_side") == 1).alias("n_left"), F.count_if(F.col("_side") == -1).alias("n_right"), *sums).collect()
    other = [g["_group"] for g in found if g.n_left != g.n_right or g.d1 or g.d2]
    equal = sum(g.n_left for g in found) - sum(g.n_left for g in found if g["_group"] in set(other))
    if other:
        counts = both.where(F.col("_group").isin(other)).groupBy(*columns).agg(
            F.count_if(F.col("_side") == 1).alias("_n_left"), F.count_if(F.col("_side") == -1).alias("_n_right"))
        equal += counts.agg(F.coalesce(F.sum(F.least("_n_left", "_n_right")), F.lit(0))).first()[0]
    return Matches(sum(g.n_left for g in found), sum(g.n_right for g in found), equal)
