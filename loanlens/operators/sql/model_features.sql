-- model_features: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT l.loan_id, l.loan_amount, l.interest_rate, l.term_months, c.age, c.income, c.income_band, c.employment_type,
       (CASE WHEN l.loan_status = 'DEFAULTED' THEN 1 WHEN l.loan_status IS NOT NULL THEN 0 END)::INTEGER AS defaulted
FROM dim_loan l JOIN dim_customer c ON c.customer_id = l.customer_id
