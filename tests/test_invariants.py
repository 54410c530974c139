"""Laws that tie the reports together, checked on the sample and odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators import kpis, staging
from loanlens.plans import queries

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_monthly_counts_sum_to_overall(spark, data_dir):
    overall = queries.kpi_default_rate_overall(spark, data_dir).first()
    sums = queries.kpi_default_rate_by_month(spark, data_dir).agg(
        F.sum("loans_originated").alias("n"), F.sum("defaults").alias("d")).first()
    assert (sums.n, sums.d) == (overall.total_loans, overall.defaulted_loans)


def test_funnel_equals_segments(spark, data_dir):
    seg = {tuple(r) for r in queries.kpi_default_rate_by_segment(spark, data_dir).collect()}
    fun = {tuple(r) for r in queries.kpi_funnel(spark, data_dir).collect()}
    assert seg == fun


def test_bucket_counts_sum_to_staged_rows(spark, data_dir):
    total = queries.kpi_delinquency_buckets(spark, data_dir).agg(F.sum("installment_count")).first()[0]
    assert total == queries.stg_payments(spark, data_dir).count()


def test_top10_is_the_head_of_the_full_ranking(spark, data_dir):
    full = queries.kpi_top_risky_customers(spark, data_dir)
    head = {tuple(r) for r in full.where(F.col("risk_rank") <= 10).collect()}
    assert {tuple(r) for r in queries.top_risky_customers_top10(spark, data_dir).collect()} == head


@pytest.mark.parametrize("name,as_of", [("export_ledger", dt.date(2016, 1, 1)),
                                        ("simulate_ledger", dt.date(2025, 6, 1))])
def test_ledger_ids_are_dense_and_nothing_is_due_after_the_snapshot(spark, data_dir, name, as_of):
    ledger = getattr(queries, name)(spark, data_dir)
    stats = ledger.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("payment_id").alias("ids"),
                       F.min("payment_id").alias("lo"), F.max("payment_id").alias("hi"),
                       F.max("due_date").alias("last")).first()
    assert stats.n == stats.ids == stats.hi and (stats.lo == 1 or stats.n == 0)
    assert stats.last is None or stats.last <= as_of


def test_dropped_and_kept_rows_partition_the_export(spark, data_dir):
    read = queries.read_loan_export_table(spark, data_dir).count()
    kept = queries.export_clean_loans(spark, data_dir).count()
    dropped = queries.export_dropped_rows(spark, data_dir).count()
    assert kept + dropped == read


def test_star_built_from_export_obeys_its_laws(spark, data_dir):
    counts = {r.metric: r.n for r in queries.export_to_star(spark, data_dir).collect()}
    assert counts["defaulted_loans"] <= counts["loans"] and counts["customers"] <= counts["loans"]
    assert counts["loans"] == queries.export_clean_loans(spark, data_dir).count()


def test_simulated_status_law(spark, data_dir):
    status = queries.simulated_loan_status(spark, data_dir)
    ledger = queries.simulate_ledger(spark, data_dir)
    a = status.where(F.col("loan_status") == "DEFAULTED").select("loan_id").distinct().count()
    b = ledger.where(F.col("status") == "DEFAULTED").select("loan_id").distinct().count()
    assert a == b


def test_audit_report_agrees_with_detail_reports(spark, data_dir):
    audit = {(r.table_name, r.check_name): r.n for r in queries.star_audit_report(spark, data_dir).collect()}
    pk = queries.primary_key_violations(spark, data_dir).collect()
    for table in ("dim_customer", "dim_loan", "dim_date", "fact_payments"):
        nulls = sum(r.n for r in pk if r.table_name == table and r.key_value is None)
        repeats = sum(r.n for r in pk if r.table_name == table and r.key_value is not None)
        assert (audit[(table, "null_keys")], audit[(table, "repeated_keys")]) == (nulls, repeats)
        assert audit[(table, "null_keys")] + audit[(table, "repeated_keys")] <= audit[(table, "rows")]
    rejects = queries.type_conformance_rejects(spark, data_dir)
    too_long = rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    for r in too_long:
        assert audit[(r.table_name, "too_long")] <= r.n


def test_repartitioning_changes_nothing(spark, data_root):
    data_dir = f"{data_root}/odd"
    loans = spark.read.parquet(f"{data_dir}/dim_loan.parquet")
    pay = spark.read.parquet(f"{data_dir}/fact_payments.parquet")
    a = kpis.kpi_vintage_analysis(staging.stg_loan(loans), staging.stg_payments(pay))
    b = kpis.kpi_vintage_analysis(staging.stg_loan(loans.repartition(13)),
                                  staging.stg_payments(pay.repartition(5, "status")))
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()]


def test_confusion_counts_agree_with_auc_report(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    auc = queries.default_model_auc(spark, data_dir).first()
    cm = queries.default_model_confusion_metrics(spark, data_dir).first()
    assert cm.tp + cm.fp + cm.tn + cm.fn == auc.test_rows
    assert cm.tp + cm.fn == auc.positives
    split = queries.stratified_split(spark, data_dir)
    assert split.where("is_test").count() == auc.test_rows
