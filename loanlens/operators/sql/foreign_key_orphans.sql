-- foreign_key_orphans: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT 'dim_loan.customer_id' AS fk_name, CAST(customer_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n FROM dim_loan WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'fact_payments.loan_id' AS fk_name, CAST(loan_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n FROM fact_payments WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM dim_loan WHERE loan_id IS NOT NULL) GROUP BY loan_id
UNION ALL
SELECT 'fact_payments.due_date' AS fk_name, CAST(due_date AS VARCHAR) AS key_value, count(*)::BIGINT AS n FROM fact_payments WHERE due_date IS NOT NULL AND due_date NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL) GROUP BY due_date
