-- stg_customer: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT customer_id, COALESCE(age, 0) AS age, COALESCE(income, 0)::DECIMAL(12,2) AS income,
       COALESCE(income_band, 'Unknown') AS income_band, COALESCE(employment_type, 'Unknown') AS employment_type,
       COALESCE(region, 'Unknown') AS region, signup_date
FROM dim_customer WHERE customer_id IS NOT NULL
