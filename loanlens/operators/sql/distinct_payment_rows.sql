-- distinct_payment_rows: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT DISTINCT payment_id, loan_id, due_date, paid_date, amount_due, amount_paid, days_late, status FROM fact_payments
