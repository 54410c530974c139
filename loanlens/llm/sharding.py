"""Sharding along a Hilbert curve, so files cover small ranges of several columns at once.

Each dimension is cut into ``2 ** bits`` levels that hold about equally many rows,
a row's levels give its place on the curve, and the curve is cut into runs of equal
row counts. Everything is a DataFrame expression. No task sorts all rows: they are
counted per block of the curve and numbered within their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from loanlens.session import materialize

#: Rows of one block, about. A curve cell that holds more is split by a hash of the row.
BLOCK_ROWS = 100_000


def _curve_states(n: int) -> list[int]:
    """For each state of the curve and each corner of its cube: next state and place on the curve.

    A state is the corner where the curve enters a cube and the axis along which it
    leaves. Entry ``state * 2**n + corner`` holds ``next_state * 2**n + place``.
    """
    size = 1 << n

    def rotate_left(value: int, by: int) -> int:
        by %= n
        return (value << by | value >> (n - by)) & (size - 1)

    def gray(i: int) -> int:
        return i ^ i >> 1

    def trailing_ones(i: int) -> int:
        return (~i & i + 1).bit_length() - 1

    place_of = {gray(i): i for i in range(size)}
    table = []
    for entry in range(size):
        for axis in range(n):
            for corner in range(size):
                place = place_of[rotate_left(corner ^ entry, n - (axis + 1) % n)]
                enters = gray((place - 1) // 2 * 2) if place else 0
                turns = trailing_ones(place - 1 if place % 2 == 0 else place) % n if place else 0
                after = entry ^ rotate_left(enters, axis + 1)
                table.append((after * n + (axis + turns + 1) % n) * size + place)
    return table


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Place along the Hilbert curve of the cell that one integer per dimension names."""
    n = len(levels)
    states = F.array(*[F.lit(x) for x in _curve_states(n)])
    corners = F.array(*[
        sum((F.shiftright(level.cast("int"), bit).bitwiseAND(1) * (1 << i) for i, level in enumerate(levels)),
            F.lit(0)) for bit in range(bits - 1, -1, -1)])

    def step(state, corner):
        found = F.get(states, state["at"] * (1 << n) + corner)
        return F.struct(F.shiftright(found, n).alias("at"),
                        (state["index"] * (1 << n) + found.bitwiseAND((1 << n) - 1)).alias("index"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(corners, start, step, lambda s: s["index"])


def _string_cuts(df: DataFrame, dim: str, levels: int) -> list[str]:
    """Where the levels of a string column end: exact quantiles over its non-null values, whole strings compared.

    Rows are counted per value first, so a frequent value is one row of the sorted
    ranges. One value per level reaches the driver at most.
    """
    counts = df.groupBy(F.col(f"`{dim}`").alias("value")).count().where(F.col("value").isNotNull())
    values = materialize(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    ranges = values.groupBy("range").agg(F.sum("count").alias("rows")).select(  # one row per task
        "range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    ends = (values.join(F.broadcast(ranges), "range")
            .select("value", F.floor(upto * levels / F.col("total")).alias("level"))
            .groupBy("level").agg(F.min("value").alias("value")).orderBy("level").collect())
    return [next(r["value"] for r in ends if r["level"] >= i) for i in range(1, levels)] if ends else []


def curve_index(df: DataFrame, dims: list[str], bits: int = 5, into: str = "curve_index") -> DataFrame:
    """Add each row's place along the curve through ``dims``, numbers or strings.

    Levels end at quantiles, so they hold about equally many rows; a null is at the
    lowest level. The quantiles are all that reaches the driver.
    """
    levels = 1 << bits
    texts = [d for d in dims if isinstance(df.schema[d].dataType, StringType)]
    values = {d: F.col(f"`{d}`") if d in texts else F.col(f"`{d}`").cast("double") for d in dims}
    cuts = {d: _string_cuts(df, d, levels) for d in texts}
    numbers = [d for d in dims if d not in texts]
    if numbers:
        steps = [i / levels for i in range(1, levels)]
        cuts |= df.agg(*[F.percentile_approx(values[d], steps).alias(d) for d in numbers]).first().asDict()

    def level(dim):
        ends = F.array(*[F.lit(c) for c in cuts[dim] or []]).cast("array<string>" if dim in texts else "array<double>")
        return F.coalesce(F.array_position(F.array_sort(F.array_append(ends, values[dim])), values[dim]) - 1,
                          F.lit(0))

    return df.withColumn(into, hilbert_index([level(d) for d in dims], bits))


def assign_shards(df: DataFrame, dims: list[str], key: str, shards: int, bits: int = 5) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    Shards are runs of the curve whose row counts differ by one at most. ``key``
    tells rows of one curve cell apart; rows alike in it are ordered by all their
    values. Columns with the names of the added ones are replaced. An empty table
    gives an empty one. All columns are stored once on the way: leave long texts out
    and join them by key afterwards.
    """
    given = df.drop("curve_index", "shard", "slot")
    placed = materialize(curve_index(given, dims, bits).select(
        F.struct(*[F.col(f"`{c}`") for c in given.columns]).alias("row"), "curve_index"))
    cell = (placed.groupBy("curve_index").count()
            .select("curve_index", F.ceil(F.col("count") / BLOCK_ROWS).alias("parts")))
    own = F.col("row")[key]
    blocked = (placed.join(cell, "curve_index")  # at most 2 ** (bits * dimensions) cells
               .withColumn("block", F.pmod(F.xxhash64(own), F.col("parts"))))
    along = Window.orderBy("curve_index", "block")
    blocks = (blocked.groupBy("curve_index", "block").count()
              .select("curve_index", "block",
                      (F.sum("count").over(along) - F.col("count")).alias("before"),
                      F.sum("count").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("curve_index", "block").orderBy(own, F.xxhash64("row"))
    return (blocked.withColumn("place", F.row_number().over(inside) - 1)
            .join(blocks, ["curve_index", "block"])
            .withColumn("place", F.col("place") + F.col("before"))
            .withColumn("shard", F.expr(f"place * {shards} div total").cast("int"))
            .withColumn("slot", F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}"))
            .select("row.*", "curve_index", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one file per shard, rows in curve order, under ``shard=<n>`` folders."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
