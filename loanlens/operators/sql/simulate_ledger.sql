-- simulate_ledger: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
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
),
sim AS (
    SELECT s.loan_id, s.m, s.due_date, s.amount_due, d.default_month, d.late_days[s.m] AS late, coalesce(d.paid_offsets[s.m], 0) AS offs
    FROM sched s LEFT JOIN draws d ON d.loan_id = s.loan_id
), sim_ledger AS (
    SELECT loan_id, m, due_date,
           CASE WHEN default_month IS NOT NULL AND m >= default_month THEN NULL
                WHEN late IS NOT NULL THEN due_date + late ELSE due_date + offs END AS paid_date,
           amount_due,
           CASE WHEN default_month IS NOT NULL AND m >= default_month THEN 0::DECIMAL(12,2) ELSE amount_due END AS amount_paid,
           (CASE WHEN default_month IS NOT NULL AND m >= default_month THEN DATE '2025-06-01' - due_date
                 WHEN late IS NOT NULL THEN late ELSE 0 END)::INTEGER AS days_late,
           CASE WHEN default_month IS NOT NULL AND m >= default_month THEN 'DEFAULTED'
                WHEN late IS NOT NULL THEN 'LATE' ELSE 'PAID' END AS status
    FROM sim
)
SELECT (row_number() OVER (ORDER BY loan_id, m, due_date NULLS FIRST, paid_date NULLS FIRST, amount_due NULLS FIRST,
                                  amount_paid NULLS FIRST, days_late NULLS FIRST, status NULLS FIRST))::BIGINT AS payment_id,
       loan_id, due_date::DATE AS due_date, paid_date::DATE AS paid_date, amount_due, amount_paid, days_late, status
FROM sim_ledger
