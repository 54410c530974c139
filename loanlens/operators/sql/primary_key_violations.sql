-- primary_key_violations: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n FROM dim_customer GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_loan' AS table_name, CAST(loan_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n FROM dim_loan GROUP BY loan_id HAVING loan_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, CAST(date_key AS VARCHAR) AS key_value, count(*)::BIGINT AS n FROM dim_date GROUP BY date_key HAVING date_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_payments' AS table_name, CAST(payment_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n FROM fact_payments GROUP BY payment_id HAVING payment_id IS NULL OR count(*) > 1
