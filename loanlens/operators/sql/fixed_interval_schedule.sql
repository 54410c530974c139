-- fixed_interval_schedule: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH loans AS (
    SELECT DISTINCT loan_id, loan_amount, term_months, origination_date FROM dim_loan
), draws AS (
    SELECT DISTINCT ON (loan_id) loan_id, default_month, late_days, paid_offsets FROM loan_behaviour
), sched AS (
    SELECT l.loan_id, r.m::INTEGER AS m, l.origination_date + CAST(30 * r.m AS INTEGER) AS due_date,
           CASE WHEN l.loan_amount IS NULL THEN NULL
                ELSE (sign(l.loan_amount * 100) * ((2 * abs((l.loan_amount * 100)::HUGEINT) + l.term_months) // (2 * l.term_months)))::DOUBLE / 100 END::DECIMAL(12,2) AS amount_due
    FROM loans l, LATERAL (SELECT unnest(generate_series(1, greatest(least(l.term_months, (DATE '2025-06-01' - l.origination_date) // 30), 0))) AS m) r
    WHERE l.term_months >= 1
)
SELECT loan_id, m, due_date::DATE AS due_date, amount_due FROM sched
