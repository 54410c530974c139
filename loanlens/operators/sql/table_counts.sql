-- table_counts: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT 'dim_customer' AS metric, count(*)::BIGINT AS n FROM dim_customer
UNION ALL
SELECT 'dim_loan' AS metric, count(*)::BIGINT AS n FROM dim_loan
UNION ALL
SELECT 'dim_date' AS metric, count(*)::BIGINT AS n FROM dim_date
UNION ALL
SELECT 'fact_payments' AS metric, count(*)::BIGINT AS n FROM fact_payments
UNION ALL
SELECT 'defaulted_loans' AS metric, count(*) FILTER (WHERE loan_status = 'DEFAULTED')::BIGINT AS n FROM dim_loan
