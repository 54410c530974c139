-- kpi_default_rate_by_month: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH stg_loan AS (
    SELECT loan_id, customer_id, COALESCE(loan_type, 'Unknown') AS loan_type, loan_amount, interest_rate,
           term_months, origination_date, upper(trim(loan_status, ' ')) AS loan_status
    FROM dim_loan WHERE loan_id IS NOT NULL AND loan_amount > 0
),
by_month AS (
    SELECT date_trunc('month', origination_date)::DATE AS origination_month,
           count(*) AS loans_originated,
           sum(CASE WHEN loan_status = 'DEFAULTED' THEN 1 ELSE 0 END) AS defaults
    FROM stg_loan GROUP BY 1
), by_month_rate AS (
    SELECT origination_month, loans_originated, defaults,
           CASE WHEN (loans_originated)::HUGEINT <> 0 THEN (sign((defaults)::HUGEINT) * sign((loans_originated)::HUGEINT) * ((20000 * abs((defaults)::HUGEINT) + abs((loans_originated)::HUGEINT)) // (2 * abs((loans_originated)::HUGEINT))))::DOUBLE / 10000 END AS default_rate
    FROM by_month
)
SELECT origination_month, loans_originated::BIGINT AS loans_originated, defaults::BIGINT AS defaults, default_rate
FROM by_month_rate ORDER BY origination_month NULLS FIRST
