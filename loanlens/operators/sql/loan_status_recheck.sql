-- loan_status_recheck: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH defaulted AS (
    SELECT DISTINCT loan_id FROM fact_payments WHERE upper(trim(status, ' ')) = 'DEFAULTED' AND loan_id IS NOT NULL
)
SELECT l.loan_id, l.loan_status, CASE WHEN d.loan_id IS NOT NULL THEN 'DEFAULTED' ELSE 'ACTIVE' END AS implied_status
FROM dim_loan l LEFT JOIN defaulted d ON d.loan_id = l.loan_id
WHERE upper(trim(l.loan_status, ' ')) IS DISTINCT FROM (CASE WHEN d.loan_id IS NOT NULL THEN 'DEFAULTED' ELSE 'ACTIVE' END)
