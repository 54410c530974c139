-- append_star_batch: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH checked AS (
SELECT 'dim_customer' AS table_name, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
                        OR false OR coalesce(length(income_band) > 20, false) OR coalesce(length(employment_type) > 30, false) OR coalesce(length(region) > 30, false))::BIGINT AS violations
FROM dim_customer
UNION ALL
SELECT 'dim_loan' AS table_name, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE loan_id IS NULL OR loan_id IN (SELECT loan_id FROM dim_loan GROUP BY loan_id HAVING count(*) > 1)
                        OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) OR coalesce(length(loan_type) > 30, false) OR coalesce(length(loan_status) > 20, false))::BIGINT AS violations
FROM dim_loan
UNION ALL
SELECT 'dim_date' AS table_name, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE date_key IS NULL OR date_key IN (SELECT date_key FROM dim_date GROUP BY date_key HAVING count(*) > 1)
                        OR false OR coalesce(length(month_name) > 10, false) OR coalesce(length(fiscal_period) > 10, false))::BIGINT AS violations
FROM dim_date
UNION ALL
SELECT 'fact_payments' AS table_name, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE payment_id IS NULL OR payment_id IN (SELECT payment_id FROM fact_payments GROUP BY payment_id HAVING count(*) > 1)
                        OR (loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM dim_loan WHERE loan_id IS NOT NULL)) OR (due_date IS NOT NULL AND due_date NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) OR coalesce(length(status) > 20, false))::BIGINT AS violations
FROM fact_payments
)
SELECT table_name, rows_in, violations, CASE WHEN (SELECT sum(violations) FROM checked) = 0 THEN rows_in ELSE 0 END::BIGINT AS rows_written FROM checked
