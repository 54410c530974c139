-- type_conformance_rejects: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, 'income_band' AS column_name, income_band AS value, length(income_band)::INTEGER AS char_length FROM dim_customer WHERE length(income_band) > 20
UNION ALL
SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, 'employment_type' AS column_name, employment_type AS value, length(employment_type)::INTEGER AS char_length FROM dim_customer WHERE length(employment_type) > 30
UNION ALL
SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, 'region' AS column_name, region AS value, length(region)::INTEGER AS char_length FROM dim_customer WHERE length(region) > 30
UNION ALL
SELECT 'dim_loan' AS table_name, CAST(loan_id AS VARCHAR) AS key_value, 'loan_type' AS column_name, loan_type AS value, length(loan_type)::INTEGER AS char_length FROM dim_loan WHERE length(loan_type) > 30
UNION ALL
SELECT 'dim_loan' AS table_name, CAST(loan_id AS VARCHAR) AS key_value, 'loan_status' AS column_name, loan_status AS value, length(loan_status)::INTEGER AS char_length FROM dim_loan WHERE length(loan_status) > 20
UNION ALL
SELECT 'dim_date' AS table_name, CAST(date_key AS VARCHAR) AS key_value, 'month_name' AS column_name, month_name AS value, length(month_name)::INTEGER AS char_length FROM dim_date WHERE length(month_name) > 10
UNION ALL
SELECT 'dim_date' AS table_name, CAST(date_key AS VARCHAR) AS key_value, 'fiscal_period' AS column_name, fiscal_period AS value, length(fiscal_period)::INTEGER AS char_length FROM dim_date WHERE length(fiscal_period) > 10
UNION ALL
SELECT 'fact_payments' AS table_name, CAST(payment_id AS VARCHAR) AS key_value, 'status' AS column_name, status AS value, length(status)::INTEGER AS char_length FROM fact_payments WHERE length(status) > 20
