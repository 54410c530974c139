-- star_audit_report: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT 'dim_customer' AS table_name, c.check_name, c.n FROM (
    SELECT count(*)::BIGINT AS rows_, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_keys,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
           count(*) FILTER (WHERE false)::BIGINT AS orphans,
           count(*) FILTER (WHERE coalesce(length(income_band) > 20, false) OR coalesce(length(employment_type) > 30, false) OR coalesce(length(region) > 30, false))::BIGINT AS too_long
    FROM dim_customer
) s, (VALUES ('rows'), ('null_keys'), ('repeated_keys'), ('orphans'), ('too_long')) v(check_name),
LATERAL (SELECT v.check_name, CASE v.check_name WHEN 'rows' THEN s.rows_ WHEN 'null_keys' THEN s.null_keys
         WHEN 'repeated_keys' THEN s.repeated_keys WHEN 'orphans' THEN s.orphans ELSE s.too_long END AS n) c
UNION ALL
SELECT 'dim_loan' AS table_name, c.check_name, c.n FROM (
    SELECT count(*)::BIGINT AS rows_, count(*) FILTER (WHERE loan_id IS NULL)::BIGINT AS null_keys,
           count(*) FILTER (WHERE loan_id IS NOT NULL AND loan_id IN (SELECT loan_id FROM dim_loan GROUP BY loan_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
           count(*) FILTER (WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)))::BIGINT AS orphans,
           count(*) FILTER (WHERE coalesce(length(loan_type) > 30, false) OR coalesce(length(loan_status) > 20, false))::BIGINT AS too_long
    FROM dim_loan
) s, (VALUES ('rows'), ('null_keys'), ('repeated_keys'), ('orphans'), ('too_long')) v(check_name),
LATERAL (SELECT v.check_name, CASE v.check_name WHEN 'rows' THEN s.rows_ WHEN 'null_keys' THEN s.null_keys
         WHEN 'repeated_keys' THEN s.repeated_keys WHEN 'orphans' THEN s.orphans ELSE s.too_long END AS n) c
UNION ALL
SELECT 'dim_date' AS table_name, c.check_name, c.n FROM (
    SELECT count(*)::BIGINT AS rows_, count(*) FILTER (WHERE date_key IS NULL)::BIGINT AS null_keys,
           count(*) FILTER (WHERE date_key IS NOT NULL AND date_key IN (SELECT date_key FROM dim_date GROUP BY date_key HAVING count(*) > 1))::BIGINT AS repeated_keys,
           count(*) FILTER (WHERE false)::BIGINT AS orphans,
           count(*) FILTER (WHERE coalesce(length(month_name) > 10, false) OR coalesce(length(fiscal_period) > 10, false))::BIGINT AS too_long
    FROM dim_date
) s, (VALUES ('rows'), ('null_keys'), ('repeated_keys'), ('orphans'), ('too_long')) v(check_name),
LATERAL (SELECT v.check_name, CASE v.check_name WHEN 'rows' THEN s.rows_ WHEN 'null_keys' THEN s.null_keys
         WHEN 'repeated_keys' THEN s.repeated_keys WHEN 'orphans' THEN s.orphans ELSE s.too_long END AS n) c
UNION ALL
SELECT 'fact_payments' AS table_name, c.check_name, c.n FROM (
    SELECT count(*)::BIGINT AS rows_, count(*) FILTER (WHERE payment_id IS NULL)::BIGINT AS null_keys,
           count(*) FILTER (WHERE payment_id IS NOT NULL AND payment_id IN (SELECT payment_id FROM fact_payments GROUP BY payment_id HAVING count(*) > 1))::BIGINT AS repeated_keys,
           count(*) FILTER (WHERE (loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM dim_loan WHERE loan_id IS NOT NULL)) OR (due_date IS NOT NULL AND due_date NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)))::BIGINT AS orphans,
           count(*) FILTER (WHERE coalesce(length(status) > 20, false))::BIGINT AS too_long
    FROM fact_payments
) s, (VALUES ('rows'), ('null_keys'), ('repeated_keys'), ('orphans'), ('too_long')) v(check_name),
LATERAL (SELECT v.check_name, CASE v.check_name WHEN 'rows' THEN s.rows_ WHEN 'null_keys' THEN s.null_keys
         WHEN 'repeated_keys' THEN s.repeated_keys WHEN 'orphans' THEN s.orphans ELSE s.too_long END AS n) c
