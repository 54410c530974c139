"""Global order at scale: prefix sums, ranks and dense row numbers.

A window with an ORDER BY and no PARTITION BY runs in one task. These helpers
get the same answers with the work spread out:

1. split the ordering key into ranges at approximate quantiles, computed by a
   ``percentile_approx`` scalar subquery (a bounded array of cut points);
2. total each range (one small row per range), turn the totals into offsets and
   broadcast them (their size is bounded by the number of ranges);
3. finish with windows partitioned by range.

Rows with equal keys always share a range, so ties are handled exactly. Inputs
are first reduced to one row per distinct key with a multiplicity, so a key held
by a third of all rows is a single row here. Plans stay lazy: nothing runs
until the result is used. A frame read by several passes is persisted
(memory, spilling to disk) so its upstream runs once; lost blocks are
recomputed from the deterministic lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_range"
# Cut points are searched in two levels of this width: a coarse pass over every
# GROUP-th cut, then one group of cuts.
_GROUP = 16


def _range_count(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(_GROUP, 4 * parts)


def _assign_ranges(df: DataFrame, lead: str, descending: bool, n_ranges: int) -> DataFrame:
    """Add a range number that never decreases along the ordering of ``lead``."""
    numeric = F.col(lead).cast("double")
    if descending:
        numeric = -numeric
    probes = [i / n_ranges for i in range(1, n_ranges)]
    accuracy = max(10000, 16 * n_ranges)
    cuts = df.agg(F.percentile_approx(numeric, probes, accuracy).alias("c")).select(
        F.struct(F.coalesce(F.col("c"), F.array().cast("array<double>")).alias("all"),
                 F.filter(F.coalesce(F.col("c"), F.array().cast("array<double>")),
                          lambda v, i: i % _GROUP == _GROUP - 1).alias("coarse")).alias("s")).scalar()
    # Cuts below the value: whole groups first, then inside the next group. The
    # cut points enter as a column, since higher-order functions take no subquery.
    staged = df.withColumn("_cuts", cuts)
    groups_below = F.size(F.filter(F.col("_cuts.coarse"), lambda c: c < numeric))
    staged = staged.withColumn("_groups_below", groups_below)
    inside = F.size(F.filter(F.slice(F.col("_cuts.all"), F.col("_groups_below") * _GROUP + 1, _GROUP),
                             lambda c: c < numeric))
    rng = F.when(numeric.isNull(), F.lit(-1 if not descending else n_ranges + 1)) \
        .otherwise(F.col("_groups_below") * _GROUP + inside)
    return staged.withColumn(_RANGE, rng).drop("_cuts", "_groups_below")


def prefix_before(df: DataFrame, order_cols: list[str], weight: str, *,
                  descending: bool = False, partition_cols: tuple[str, ...] = (),
                  out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows that sort strictly before this row.

    ``df`` must hold one row per distinct (partition_cols, order_cols) key.
    Ordering is by ``order_cols`` (all descending when ``descending``), NULLs
    first ascending and last descending, within each group of the
    low-cardinality ``partition_cols``. The first order column must be numeric.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = _assign_ranges(df, order_cols[0], descending, _range_count(df))
    pcols = list(partition_cols)
    totals = ranged.groupBy(*pcols, _RANGE).agg(F.sum(weight).alias("_range_total"))
    # One row per range: a small frame, ordered in one task.
    w_tot = Window.partitionBy(*pcols).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*pcols, _RANGE,
                            F.coalesce(F.sum("_range_total").over(w_tot), F.lit(0)).alias("_offset"))
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()
             for c in order_cols]
    w_in = Window.partitionBy(*pcols, _RANGE).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("_inner", F.coalesce(F.sum(weight).over(w_in), F.lit(0)))
    # Offsets have one row per range: a bounded, broadcast-safe side.
    joined = inner.join(F.broadcast(offsets), on=[*pcols, _RANGE], how="inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_inner")).cast("long")) \
        .drop(_RANGE, "_offset", "_inner")


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """RANK() OVER (ORDER BY value DESC) without a single-partition window.

    rank = 1 + number of rows with a larger value; ties share a rank and the next
    rank skips. NULL values rank after all others, as with DESC NULLS LAST.
    Ranks are computed once per distinct value and joined back with hot values
    salted, so a value shared by a third of all rows does not land in one task.
    """
    from loanlens.operators.joins import skew_safe_join

    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_before(counts, [value], "_n", descending=True, out="_before") \
        .select(value, (F.col("_before") + 1).alias(out))
    valued = skew_safe_join(df.where(F.col(value).isNotNull()), ranked, value)
    non_null = df.where(F.col(value).isNotNull()).agg(F.count(F.lit(1))).scalar()
    nulls = df.where(F.col(value).isNull()).withColumn(out, (non_null + 1).cast("long"))
    return valued.select(*df.columns, out).unionByName(nulls.select(*df.columns, out))


def expand_copies(df: DataFrame, count_col: str, index_col: str,
                  chunk: int = 100_000) -> DataFrame:
    """One output row per copy: ``count_col`` copies of each row, numbered 0..count-1.

    Rows with more than ``chunk`` copies are first cut into chunks that are
    shuffled over tasks, so a row with a huge count is not expanded by one task.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    c = F.col(count_col)
    small = df.where(c <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(0).cast("long"), c - 1)))
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = (df.where(c > chunk)
             .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((c - 1) / chunk).cast("long"))))
             .repartition(n_tasks, "_chunk", *df.columns))
    lo = F.col("_chunk") * chunk
    large = large.withColumn(index_col, F.explode(F.sequence(lo, F.least(lo + chunk, c) - 1))).drop("_chunk")
    return small.unionByName(large)


def number_rows(df: DataFrame, group_col: str, order_cols: list[str], out: str) -> DataFrame:
    """Dense row numbers 1..n ordered by ``group_col``, then ``order_cols``, then the other columns.

    Identical rows take consecutive numbers. Each distinct row is numbered once
    with its multiplicity; per-group offsets come from ``prefix_before`` and the
    order inside a group from a window partitioned by the group.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_mult")).persist(StorageLevel.MEMORY_AND_DISK)
    per_group = distinct.groupBy(group_col).agg(F.sum("_mult").alias("_group_n"))
    group_offsets = prefix_before(per_group, [group_col], "_group_n", out="_group_before") \
        .select(group_col, "_group_before")
    rest = [c for c in cols if c != group_col and c not in order_cols]
    w = Window.partitionBy(group_col).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols + rest]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = distinct.withColumn("_in_group", F.coalesce(F.sum("_mult").over(w), F.lit(0)))
    start = within.join(group_offsets, on=group_col, how="inner")
    start = start.withColumn("_start", F.col("_group_before") + F.col("_in_group") + 1)
    expanded = expand_copies(start, "_mult", "_copy")
    return expanded.withColumn(out, (F.col("_start") + F.col("_copy")).cast("long")) \
        .select(out, *cols)
