-- conflicting_payment_rows: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH d AS (
    SELECT DISTINCT payment_id, loan_id, due_date, paid_date, amount_due, amount_paid, days_late, status FROM fact_payments
)
SELECT * FROM d WHERE payment_id IN (SELECT payment_id FROM d WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)
