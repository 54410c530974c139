-- kpi_default_rate_overall: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH stg_loan AS (
    SELECT loan_id, customer_id, COALESCE(loan_type, 'Unknown') AS loan_type, loan_amount, interest_rate,
           term_months, origination_date, upper(trim(loan_status, ' ')) AS loan_status
    FROM dim_loan WHERE loan_id IS NOT NULL AND loan_amount > 0
)
SELECT CASE WHEN (count(*))::HUGEINT <> 0 THEN (sign((sum(CASE WHEN loan_status = 'DEFAULTED' THEN 1 ELSE 0 END))::HUGEINT) * sign((count(*))::HUGEINT) * ((20000 * abs((sum(CASE WHEN loan_status = 'DEFAULTED' THEN 1 ELSE 0 END))::HUGEINT) + abs((count(*))::HUGEINT)) // (2 * abs((count(*))::HUGEINT))))::DOUBLE / 10000 END AS default_rate,
       count(*)::BIGINT AS total_loans,
       sum(CASE WHEN loan_status = 'DEFAULTED' THEN 1 ELSE 0 END)::BIGINT AS defaulted_loans
FROM stg_loan
