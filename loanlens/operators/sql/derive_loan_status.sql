-- derive_loan_status: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH defaulted_ids AS (
    SELECT DISTINCT loan_id FROM fact_payments WHERE upper(trim(status, ' ')) = 'DEFAULTED' AND loan_id IS NOT NULL
)
SELECT l.loan_id, l.customer_id, l.loan_type, l.loan_amount, l.interest_rate, l.term_months, l.origination_date,
       CASE WHEN d.loan_id IS NOT NULL THEN 'DEFAULTED' ELSE 'ACTIVE' END AS loan_status
FROM dim_loan l LEFT JOIN defaulted_ids d ON d.loan_id = l.loan_id
