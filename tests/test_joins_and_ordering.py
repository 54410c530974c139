"""Balanced joins and distributed orderings against plain Spark and brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators.joins import hot_keys, skew_safe_join
from loanlens.operators.ordering import number_rows, prefix_before, rank_desc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_skew_safe_join_equals_plain_join(spark):
    # Made-up loans: key 7 owns most rows, some rows are exact copies, some keys have no borrower.
    loans = [(i, 7 if i % 3 else i % 11, float(i % 5)) for i in range(600)] + [(1, 7, 1.0)] * 40 + [(2, None, 0.0)]
    people = [(k, f"r{k}") for k in range(10)] + [(7, "copy")]
    big = spark.createDataFrame(loans, "loan_id long, customer_id long, rate double")
    small = spark.createDataFrame(people, "customer_id long, region string")
    assert [r.customer_id for r in hot_keys(big, "customer_id").collect()] == [7]
    for how in ("inner", "left"):
        assert _rows(skew_safe_join(big, small, "customer_id", how)) == _rows(big.join(small, "customer_id", how))


def test_rank_desc_matches_window_rank(spark):
    rnd = random.Random(1)
    data = [(i, float(rnd.randint(0, 50)) if i % 17 else None) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, v double")
    expected = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert _rows(rank_desc(df, "v", out="r")) == _rows(expected)


def test_prefix_before_by_group(spark):
    rnd = random.Random(2)
    data = sorted({(rnd.randint(0, 1), rnd.randint(-10**12, 10**12)) for _ in range(3000)})
    df = spark.createDataFrame([(g, k, k % 7 + 1) for g, k in data], "g int, k long, w long")
    got = {(r.g, r.k): r.before for r in prefix_before(df, ["k"], "w", partition_cols=("g",)).collect()}
    for g in (0, 1):
        run = 0
        for gg, k in data:
            if gg == g:
                assert got[(g, k)] == run
                run += k % 7 + 1


def test_number_rows_dense_with_copies(spark):
    data = [(1, 2, "a")] * 5 + [(1, 1, "b"), (2, 1, "c"), (0, 3, "d"), (2, 1, "c")]
    df = spark.createDataFrame(data, "g long, m int, x string")
    got = number_rows(df, "g", ["m"], out="id").orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(data) + 1))
    assert [(r.g, r.m, r.x) for r in got] == sorted(data)


def test_rank_desc_with_a_hot_tie(spark):
    rnd = random.Random(4)
    data = [(i, 7.0 if i % 3 == 0 else float(rnd.randint(0, 20)) if i % 11 else None) for i in range(1500)]
    df = spark.createDataFrame(data, "id long, v double")
    expected = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert [r.v for r in hot_keys(df.where(F.col("v").isNotNull()), "v").collect()] == [7.0]
    assert _rows(rank_desc(df, "v", out="r")) == _rows(expected)


def test_hot_key_table_is_bounded_by_partitions(spark):
    rnd = random.Random(8)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = [(rnd.choice([1, 1, 1, 2, 2, 3]) if i % 2 else rnd.randint(0, 10**6),) for i in range(5000)]
    hot = hot_keys(spark.createDataFrame(data, "k long"), "k").collect()
    assert 1 <= len(hot) <= parts
    assert all(1 <= r._salts <= parts for r in hot)
