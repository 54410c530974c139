"""Physical plans: no Cartesian products, nested-loop joins or Python evaluation; pruned scans."""

import contextlib
import io

import pytest

from loanlens.operators import kpis
from loanlens.plans import queries

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas")
QUERIES = ["kpi_default_rate_by_segment", "kpi_portfolio_at_risk", "kpi_ead_lgd", "kpi_vintage_analysis",
           "kpi_top_risky_customers", "top_risky_customers_top10", "export_dim_customer", "export_ledger",
           "simulate_ledger", "derive_loan_status", "rule_risk_score", "star_audit_report", "model_features",
           "stratified_split", "collections_by_fiscal_period"]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_slow_operators(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(queries.kpi_portfolio_at_risk(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("paid_date" not in s and "status:" not in s for s in schemas)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(payment_id)" in p for p in pushed)


VINTAGE_REPORTS = {
    "kpi_vintage_analysis": kpis.kpi_vintage_analysis,
    "kpi_cohort_6mo_snapshot": lambda loan, pay: kpis.kpi_cohort_6mo_snapshot(kpis.kpi_vintage_analysis(loan, pay, ordered=False)),
    "vintage_preview": lambda loan, pay: kpis.vintage_preview(kpis.kpi_vintage_analysis(loan, pay, ordered=False)),
}


@pytest.mark.parametrize("name", VINTAGE_REPORTS)
def test_vintage_reports_do_not_sort_installments_by_loan(spark, name):
    """One account may hold a tenth of all installments, which a sort would keep in one task's memory."""
    loan = spark.sql("SELECT id loan_id, DATE'2024-01-31' origination_date FROM range(3)")
    pay = spark.sql("SELECT 1L loan_id, DATE'2024-07-01' due_date, 'PAID' status FROM range(100)")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        report = VINTAGE_REPORTS[name](loan, pay)
        assert "SortMergeJoin" not in _plan(report)
        assert [r.loans_in_cohort for r in report.collect()] == [100]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
