-- stg_loan: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT loan_id, customer_id, COALESCE(loan_type, 'Unknown') AS loan_type, loan_amount, interest_rate,
       term_months, origination_date, upper(trim(loan_status, ' ')) AS loan_status
FROM dim_loan WHERE loan_id IS NOT NULL AND loan_amount > 0
