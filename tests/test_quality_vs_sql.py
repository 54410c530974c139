"""Integrity checks, loads and the view report against SQL, on sample and odd tables."""

import pytest
from loanlens.plans import queries
from loanlens.plans.report import run_sql

CASES = ["primary_key_violations", "foreign_key_orphans", "table_counts", "type_conformance_rejects",
         "star_audit_report", "income_band_recheck", "loan_status_recheck", "load_star", "append_star_batch", "kpi_report"]


def test_kpi_report_publishes_views(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    listing = queries.kpi_report(spark, data_dir)
    names = [r.view_name for r in listing.collect()]
    assert len(names) == 16 and names[0] == "stg_customer"
    for name in ("kpi_ead_lgd", "kpi_top_risky_customers", "kpi_cohort_6mo_snapshot"):
        assert sorted(map(tuple, spark.sql(f"SELECT * FROM {name}").collect()), key=str) == sorted(
            map(tuple, getattr(queries, name)(spark, data_dir).collect()), key=str)
    preview = run_sql(spark, "SELECT * FROM kpi_vintage_analysis ORDER BY vintage_month, months_on_book LIMIT 20")
    assert preview.collect() == queries.vintage_preview(spark, data_dir).collect()
