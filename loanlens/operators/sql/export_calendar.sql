-- export_calendar: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
WITH src AS (
    SELECT CASE WHEN "id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "id" END AS "id",
           CASE WHEN "member_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "member_id" END AS "member_id",
           CASE WHEN "loan_amnt" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "loan_amnt" END AS "loan_amnt",
           CASE WHEN "term" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "term" END AS "term",
           CASE WHEN "int_rate" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "int_rate" END AS "int_rate",
           CASE WHEN "installment" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "installment" END AS "installment",
           CASE WHEN "issue_d" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "issue_d" END AS "issue_d",
           CASE WHEN "loan_status" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "loan_status" END AS "loan_status",
           CASE WHEN "purpose" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "purpose" END AS "purpose",
           CASE WHEN "annual_inc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "annual_inc" END AS "annual_inc",
           CASE WHEN "emp_length" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "emp_length" END AS "emp_length",
           CASE WHEN "addr_state" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "addr_state" END AS "addr_state",
           CASE WHEN "last_pymnt_d" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "last_pymnt_d" END AS "last_pymnt_d"
    FROM loan_export
), classified AS (
    SELECT *,
           CASE WHEN regexp_full_match(coalesce(member_id, id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(coalesce(member_id, id) AS DOUBLE) END AS member_num,
           CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{2}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(issue_d, 1, 3))) IS NOT NULL THEN make_date(CASE WHEN CAST(substr(issue_d, 5, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(substr(issue_d, 5, 2) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(issue_d, 1, 3))), 1) END AS issue_date
    FROM src
), reasoned AS (
    SELECT *,
           CASE WHEN id IS NULL OR loan_amnt IS NULL OR term IS NULL OR issue_d IS NULL THEN 'missing_field'
                WHEN member_num IS NULL OR member_num <> floor(member_num) THEN 'bad_member'
                WHEN issue_date IS NULL THEN 'bad_issue_date' END AS reason
    FROM classified
), typed AS (
    SELECT CAST(id AS BIGINT) AS loan_id, CAST(member_num AS BIGINT) AS member_id,
           CAST(loan_amnt AS DECIMAL(14,2)) AS loan_amount,
           CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) AS term_months,
           CAST(replace(replace(int_rate, '%', ''), ' ', '') AS DOUBLE) AS interest_rate,
           replace(replace(int_rate, '%', ''), ' ', '') AS rate_text,
           TRY_CAST(installment AS DECIMAL(38,10)) AS stated,
           issue_date, CASE WHEN regexp_full_match(last_pymnt_d, '[A-Za-z]{3}-[0-9]{2}') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(last_pymnt_d, 1, 3))) IS NOT NULL THEN make_date(CASE WHEN CAST(substr(last_pymnt_d, 5, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(substr(last_pymnt_d, 5, 2) AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(last_pymnt_d, 1, 3))), 1) END AS last_payment_date,
           loan_status AS source_status,
           CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 'DEFAULTED' ELSE 'ACTIVE' END AS loan_status,
           purpose, annual_inc, emp_length, addr_state
    FROM reasoned WHERE reason IS NULL
), clean AS (
    SELECT loan_id, member_id, loan_amount, term_months, interest_rate,
           (CASE WHEN stated > 0 THEN round(stated, 2)
                 ELSE ((CASE WHEN (term_months)::HUGEINT <> 0 THEN sign((loan_amount * 100)::HUGEINT) * sign((term_months)::HUGEINT) * ((2 * abs((loan_amount * 100)::HUGEINT) + abs((term_months)::HUGEINT)) // (2 * abs((term_months)::HUGEINT))) END)::DOUBLE / 100) END)::DECIMAL(12,2) AS installment,
           issue_date, last_payment_date,
           (CASE WHEN last_payment_date IS NULL THEN term_months
                 ELSE least(greatest((year(last_payment_date) * 12 + month(last_payment_date)) - (year(issue_date) * 12 + month(issue_date)) + 1, 0), term_months) END)::INTEGER AS months_paid,
           source_status, loan_status, purpose, annual_inc, emp_length, addr_state, rate_text
    FROM typed
)
SELECT d::DATE AS date_key, day(d)::INTEGER AS day_num, month(d)::INTEGER AS month_num, strftime(d, '%b') AS month_name,
       quarter(d)::INTEGER AS quarter_num, year(d)::INTEGER AS year_num, 'FY' || year(d) || '-Q' || quarter(d) AS fiscal_period
FROM (SELECT unnest(generate_series((SELECT min(issue_date) FROM clean)::TIMESTAMP, TIMESTAMP '2016-01-01', INTERVAL 1 DAY)) AS d)
WHERE (SELECT min(issue_date) FROM clean) IS NOT NULL
