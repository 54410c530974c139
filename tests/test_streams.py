"""Streaming jobs: fed in shuffled pieces, one file per batch, stopped and restarted."""

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.operators import sql_text
from loanlens.plans import queries
from loanlens.plans import train
from loanlens.sources import keyed
from loanlens.streaming import jobs as streams
from tests.oracle import assert_same_rows


def _split_feed(spark, data_dir, table, pieces=5, seed=11):
    """Write a table as several Parquet files in a shuffled order; return (feed folder, [file folders])."""
    root = tempfile.mkdtemp(prefix="feed-")
    df = spark.read.parquet(f"{data_dir}/{table}.parquet").withColumn("_r", F.rand(seed))
    paths = []
    for i in range(pieces):
        lo, hi = i / pieces, (i + 1) / pieces
        piece = df.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r")
        path = f"{root}/part-{i}"
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return root, paths


def _files(paths):
    out = []
    for p in paths:
        out += [os.path.join(p, f) for f in sorted(os.listdir(p)) if f.endswith(".parquet")]
    return out


def _feed_from(paths, upto):
    """A folder holding the first ``upto`` pieces as files, so a restart can see new files arrive."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for i, f in enumerate(_files(paths)[:upto]):
        os.link(f, f"{folder}/piece-{i}.parquet")
    return folder


def _add(folder, paths, start):
    for i, f in enumerate(_files(paths)):
        if i >= start:
            os.link(f, f"{folder}/piece-{i}.parquet")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


def test_delinquency_stream_with_restart(spark, data_dir):
    _, paths = _split_feed(spark, data_dir, "fact_payments")
    feed = _feed_from(paths, 2)
    out = tempfile.mkdtemp(prefix="out-")
    streams.payments_stream_delinquency(spark, feed, out, max_files_per_trigger=1)
    _add(feed, paths, 2)
    result = streams.payments_stream_delinquency(spark, feed, out, max_files_per_trigger=1)
    assert sorted(result.collect()) == sorted(queries.kpi_delinquency_buckets(spark, data_dir).collect())


def test_portfolio_at_risk_stream_with_restart(spark, data_dir):
    _, paths = _split_feed(spark, data_dir, "fact_payments", seed=3)
    feed = _feed_from(paths, 3)
    out = tempfile.mkdtemp(prefix="out-")
    streams.payments_stream_portfolio_at_risk(spark, feed, out, max_files_per_trigger=1)
    _add(feed, paths, 3)
    result = streams.payments_stream_portfolio_at_risk(spark, feed, out, max_files_per_trigger=1)
    assert result.collect() == queries.kpi_portfolio_at_risk(spark, data_dir).collect()


def _vintages(spark, loans, payments, out, schema, **options):
    return streams.star_stream_vintage_analysis(spark, loans, payments, out, schema, max_files_per_trigger=1, **options)


@pytest.mark.parametrize("ahead", ["dim_loan", "fact_payments"])
def test_vintage_stream_whichever_table_runs_ahead(spark, data_dir, monkeypatch, ahead):
    schema = spark.read.parquet(f"{data_dir}/dim_loan.parquet").schema
    pieces = {t: _split_feed(spark, data_dir, t, pieces=3, seed=4)[1] for t in ("dim_loan", "fact_payments")}
    feeds = {t: _feed_from(paths, 3 if t == ahead else 0) for t, paths in pieces.items()}
    out = tempfile.mkdtemp(prefix="out-")
    first = _vintages(spark, feeds["dim_loan"], feeds["fact_payments"], out, schema)
    assert first.collect() == []
    for table, paths in pieces.items():
        if table != ahead:
            _add(feeds[table], paths, 0)
    write = streams._write_batch

    def stop_after_write(df, path):
        write(df, path)
        if path.endswith("batch=4"):
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(streams, "_write_batch", stop_after_write)
        with pytest.raises(Exception, match="stopped for the test"):
            _vintages(spark, feeds["dim_loan"], feeds["fact_payments"], out, schema)
    result = _vintages(spark, feeds["dim_loan"], feeds["fact_payments"], out, schema)
    assert result.collect() == queries.kpi_vintage_analysis(spark, data_dir).collect()


def test_vintage_stream_counts_installments_again_for_a_repeated_loan(spark):
    """Loan 1 arrives twice, with installments before, between and after; loan 2 never arrives."""
    loans, payments = tempfile.mkdtemp(prefix="loans-"), tempfile.mkdtemp(prefix="payments-")
    out = tempfile.mkdtemp(prefix="out-")
    loan = spark.sql("""SELECT 1L loan_id, 5L customer_id, 'Auto' loan_type, 100.00BD loan_amount, 9.00BD interest_rate,
                        12 term_months, DATE'2024-01-31' origination_date, 'ACTIVE' loan_status""")

    def pay(payment_id, loan_id, due, status):
        spark.sql(f"""SELECT {payment_id}L payment_id, {loan_id}L loan_id, DATE'{due}' due_date, CAST(NULL AS DATE) paid_date,
                      CAST(10 AS DECIMAL(12,2)) amount_due, CAST(0 AS DECIMAL(12,2)) amount_paid, 0 days_late,
                      '{status}' status""").write.mode("append").parquet(payments)

    def counts():
        rows = _vintages(spark, loans, payments, out, loan.schema, spread=3).collect()
        return {r.months_on_book: (r.loans_in_cohort, r.cumulative_defaults, r.cohort_default_rate) for r in rows}

    pay(1, 1, "2024-02-01", "PAID")
    pay(2, 2, "2024-02-01", "PAID")
    assert counts() == {}
    loan.write.mode("append").parquet(loans)
    assert counts() == {1: (1, 0, 0.0)}
    pay(3, 1, "2024-02-28", " defaulted")
    assert counts() == {1: (2, 1, 0.5)}
    loan.write.mode("append").parquet(loans)
    assert counts() == {1: (4, 2, 0.5)}
    pay(4, 1, "2024-03-31", "PAID")
    assert counts() == {1: (4, 2, 0.5), 2: (2, 0, 0.0)}


def test_vintage_stream_finds_partners_in_its_tables_not_in_state(spark):
    """State for every installment of a large feed would outgrow the executors."""
    loans, payments, out = (tempfile.mkdtemp(prefix=p) for p in ("loans-", "payments-", "out-"))
    loan = spark.sql("SELECT 1L loan_id, 5L customer_id, 'Auto' loan_type, 100.00BD loan_amount, 'ACTIVE' loan_status, "
                     "9.00BD interest_rate, 12 term_months, DATE'2024-01-31' origination_date")
    loan.write.mode("append").parquet(loans)
    for first in (0, 10):
        spark.sql(f"""SELECT id payment_id, 1L loan_id, DATE'2024-02-01' due_date, CAST(NULL AS DATE) paid_date,
                      CAST(10 AS DECIMAL(12,2)) amount_due, CAST(0 AS DECIMAL(12,2)) amount_paid, 0 days_late, 'PAID' status
                      FROM range({first}, {first + 10})""").coalesce(1).write.mode("append").parquet(payments)
    assert [r.loans_in_cohort for r in _vintages(spark, loans, payments, out, loan.schema).collect()] == [20]
    assert not Path(out, "_checkpoint", "state").exists()


def test_monthly_default_rate_stream(spark, data_dir):
    _, paths = _split_feed(spark, data_dir, "dim_loan")
    feed = _feed_from(paths, 5)
    schema = spark.read.parquet(f"{data_dir}/dim_loan.parquet").schema
    result = streams.loans_stream_default_rate_by_month(spark, feed, tempfile.mkdtemp(), schema,
                                                        max_files_per_trigger=2)
    assert_same_rows(result, data_dir, sql_text("kpi_default_rate_by_month"))


def _written(folder):
    return {str(p) for p in Path(folder).rglob("part-*") if "versions" not in p.parts}


def test_merges_rewrite_only_the_buckets_that_they_touch(spark):
    path = tempfile.mkdtemp(prefix="keyed-")
    schema = "id long, value long"

    def largest(rows):
        return rows.groupBy("id").agg(F.max("value").alias("value"))

    first = spark.range(400).select("id", F.col("id").alias("value"))
    keyed.merge_keyed(first, path, "id", largest, version=0, buckets=16)
    before = _written(path)
    changes = spark.createDataFrame([(7, 70), (7, 71), (8, 1), (1_000, 5)], schema)
    for _ in range(2):  # the second time it is a replay
        keyed.merge_keyed(changes, path, "id", largest, version=4, buckets=16)
    assert len(before) == 16 and len(_written(path) - before) <= 3
    rows = {r.id: r.value for r in keyed.read_keyed(spark, path, first.schema).collect()}
    assert rows == {i: i for i in range(400)} | {7: 71, 1_000: 5}
    keyed.merge_keyed(first.where("id < 0"), path, "id", largest, version=5, buckets=16)
    assert keyed.read_keyed(spark, path, first.schema).count() == 401


def test_dedup_stream(spark, data_dir):
    _, paths = _split_feed(spark, data_dir, "fact_payments", seed=9)
    feed = _feed_from(paths, 5)
    ledger, quarantine = streams.payments_stream_dedup(spark, feed, tempfile.mkdtemp(), max_files_per_trigger=1)
    assert_same_rows(ledger, data_dir, sql_text("distinct_payment_rows"))
    assert_same_rows(quarantine, data_dir, sql_text("conflicting_payment_rows"))


def test_dedup_stream_knows_earlier_rows_from_its_ledger(spark, monkeypatch):
    """Rows repeat within and across batches, some without an id; a stop comes after the second ledger write."""
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="out-")

    def arrive(*rows):
        values = ", ".join(f"({i}, {loan})" for i, loan in rows)
        spark.sql(f"""SELECT CAST(i AS LONG) payment_id, CAST(loan AS LONG) loan_id, DATE'2024-02-01' due_date,
                      CAST(NULL AS DATE) paid_date, CAST(10 AS DECIMAL(12,2)) amount_due, CAST(0 AS DECIMAL(12,2)) amount_paid,
                      0 days_late, 'PAID' status FROM VALUES {values} AS v(i, loan)""").coalesce(1).write.mode("append").parquet(feed)

    def ids(rows):
        return sorted(((r.payment_id, r.loan_id) for r in rows.collect()), key=str)

    arrive((1, 7), (1, 7), ("NULL", 7), (2, 7))
    ledger, quarantine = streams.payments_stream_dedup(spark, feed, out)
    assert ids(ledger) == [(1, 7), (2, 7), (None, 7)] and ids(quarantine) == []
    arrive((1, 7), ("NULL", 7), ("NULL", 8), (2, 9), (3, 7))
    write = streams._write_batch

    def stop_after_write(df, path):
        write(df, path)
        if path.endswith("ledger/batch=1"):
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(streams, "_write_batch", stop_after_write)
        with pytest.raises(Exception, match="stopped for the test"):
            streams.payments_stream_dedup(spark, feed, out)
    ledger, quarantine = streams.payments_stream_dedup(spark, feed, out)
    assert ids(ledger) == [(1, 7), (2, 7), (2, 9), (3, 7), (None, 7), (None, 8)]
    assert ids(quarantine) == [(2, 7), (2, 9)]
    assert not Path(out, "_checkpoint", "state").exists()


def test_application_stream_matches_batch_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    model_dir = tempfile.mkdtemp(prefix="model-")
    loans = spark.read.parquet(f"{data_dir}/dim_loan.parquet")
    customers = spark.read.parquet(f"{data_dir}/dim_customer.parquet")
    train.train_default_model(loans, customers, model_dir)
    stored = train.load_model(spark, model_dir)
    apps = spark.read.parquet(f"{data_dir}/loan_applications.parquet")
    batch = {r.application_id: r.default_probability for r in train.score_applications(apps, stored).collect()}
    _, paths = _split_feed(spark, data_dir, "loan_applications", pieces=4)
    feed = _feed_from(paths, 4)
    streamed = streams.score_applications_stream(spark, feed, tempfile.mkdtemp(), apps.schema, stored,
                                                 max_files_per_trigger=1).collect()
    assert len(streamed) == len(batch)
    assert {r.application_id: r.default_probability for r in streamed} == batch


def test_reports_before_any_batch(spark, data_root):
    feed = tempfile.mkdtemp(prefix="nofiles-")
    schema = spark.read.parquet(f"{data_root}/sf0.001/dim_loan.parquet").schema
    assert streams.payments_stream_delinquency(spark, feed, tempfile.mkdtemp()).collect() == []
    par = streams.payments_stream_portfolio_at_risk(spark, feed, tempfile.mkdtemp()).collect()
    assert [tuple(r) for r in par] == [(None, None, None)]
    assert streams.loans_stream_default_rate_by_month(spark, feed, tempfile.mkdtemp(), schema).collect() == []
