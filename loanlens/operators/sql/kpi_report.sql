-- kpi_report: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT view_name FROM (VALUES ('stg_customer'), ('stg_loan'), ('stg_payments'), ('kpi_default_rate_overall'), ('kpi_default_rate_by_month'), ('kpi_default_rate_by_segment'), ('kpi_delinquency_buckets'), ('kpi_portfolio_at_risk'), ('kpi_ead_lgd'), ('kpi_recovery_rate'), ('kpi_vintage_analysis'), ('kpi_funnel'), ('kpi_top_risky_customers'), ('kpi_default_rate_mom_change'), ('kpi_default_rate_rolling_avg'), ('kpi_cohort_6mo_snapshot')) v(view_name)
