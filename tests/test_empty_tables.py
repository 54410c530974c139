"""Every job over tables with no rows: empty reports, NULL ratios, nothing fails."""

import tempfile

import pytest

from loanlens.plans import queries

TABLES = ("dim_customer", "dim_loan", "fact_payments", "dim_date", "loan_export", "loan_behaviour",
          "loan_applications")
NEEDS_TRAINING_ROWS = {"fit_default_model", "default_model_auc", "default_model_confusion_metrics",
                       "default_model_train_score", "score_applications", "score_applications_stream"}
JOBS = ["stg_customer", "stg_loan", "stg_payments", "kpi_default_rate_overall", "kpi_default_rate_by_month",
        "kpi_default_rate_by_segment", "kpi_delinquency_buckets", "kpi_portfolio_at_risk", "kpi_ead_lgd",
        "kpi_recovery_rate", "kpi_vintage_analysis", "kpi_funnel", "kpi_top_risky_customers",
        "top_risky_customers_top10", "kpi_default_rate_mom_change", "kpi_default_rate_rolling_avg",
        "kpi_cohort_6mo_snapshot", "vintage_preview", "read_loan_export_table", "export_clean_loans",
        "export_dropped_rows", "export_dim_customer", "export_dim_loan", "export_monthly_schedule",
        "export_ledger", "export_calendar", "export_to_star", "export_default_rate_by_month",
        "export_default_rate_by_segment", "export_vintage_analysis", "export_ead_lgd", "fixed_interval_schedule",
        "simulate_ledger", "derive_loan_status", "simulated_loan_status", "simulated_vintage_analysis",
        "rule_risk_score", "primary_key_violations", "foreign_key_orphans", "table_counts",
        "type_conformance_rejects", "star_audit_report", "income_band_recheck", "load_star", "append_star_batch",
        "kpi_report", "model_features", "encode_features", "stratified_split", "payments_stream_delinquency",
        "payments_stream_portfolio_at_risk", "loans_stream_default_rate_by_month", "payments_stream_dedup",
        "export_customers_stream", "star_stream_vintage_analysis", "collections_by_fiscal_period", "loan_status_recheck"]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    folder = tempfile.mkdtemp(prefix="empty-")
    for t in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(queries, name)(spark, empty_dir).collect()
    if name in ("kpi_default_rate_overall",):
        assert [tuple(r) for r in rows] == [(None, 0, None)]
    elif name in ("kpi_portfolio_at_risk", "payments_stream_portfolio_at_risk"):
        assert [tuple(r) for r in rows] in ([(None, None, None)], [])
    elif name == "kpi_recovery_rate":
        assert [tuple(r) for r in rows] == [(None,)]
    elif name in ("table_counts", "export_to_star"):
        assert all(r.n == 0 for r in rows) and len(rows) == 5
    elif name == "star_audit_report":
        assert len(rows) == 20 and all(r.n == 0 for r in rows)
    elif name in ("load_star", "append_star_batch"):
        assert len(rows) == 4 and all(r.rows_in == 0 and r.rows_written == 0 for r in rows)
    elif name == "kpi_report":
        assert len(rows) == 16
    else:
        assert rows == []


def test_training_needs_rows(spark, empty_dir):
    for name in sorted(NEEDS_TRAINING_ROWS):
        with pytest.raises(Exception):
            getattr(queries, name)(spark, empty_dir).collect()
