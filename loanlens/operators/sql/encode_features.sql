-- encode_features: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH f AS (
    SELECT l.loan_id, l.loan_amount, l.interest_rate, l.term_months, c.age, c.income, c.income_band, c.employment_type,
           (CASE WHEN l.loan_status = 'DEFAULTED' THEN 1 WHEN l.loan_status IS NOT NULL THEN 0 END)::INTEGER AS defaulted
    FROM dim_loan l JOIN dim_customer c ON c.customer_id = l.customer_id
), kept AS (
    SELECT loan_id, defaulted, loan_amount, interest_rate, term_months, coalesce(age, 0) AS age,
           coalesce(income, 0) AS income, income_band, employment_type
    FROM f
    WHERE defaulted IS NOT NULL AND loan_amount IS NOT NULL AND interest_rate IS NOT NULL AND term_months IS NOT NULL
), levels AS (
    SELECT (SELECT list(DISTINCT income_band ORDER BY income_band) FROM kept WHERE income_band IS NOT NULL) AS bands,
           (SELECT list(DISTINCT employment_type ORDER BY employment_type) FROM kept WHERE employment_type IS NOT NULL) AS jobs
)
SELECT k.loan_id, k.defaulted,
       [k.loan_amount::DOUBLE, k.interest_rate::DOUBLE, k.term_months::DOUBLE, k.age::DOUBLE, k.income::DOUBLE]
       || list_transform(coalesce(v.bands[2:], []), lambda x: CASE WHEN k.income_band = x THEN 1.0 ELSE 0.0 END::DOUBLE)
       || list_transform(coalesce(v.jobs[2:], []), lambda x: CASE WHEN k.employment_type = x THEN 1.0 ELSE 0.0 END::DOUBLE) AS features
FROM kept k, levels v
