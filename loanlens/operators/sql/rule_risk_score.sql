-- rule_risk_score: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT l.loan_id,
       least(0.05 + CASE WHEN c.income_band IN ('<25k', '25k-50k') THEN 0.10 ELSE 0 END
                  + CASE WHEN c.employment_type IN ('Unemployed', 'Self-Employed') THEN 0.08 ELSE 0 END
                  + CASE WHEN c.age < 28 THEN 0.05 ELSE 0 END
                  + CASE WHEN l.interest_rate > 15 THEN 0.06 ELSE 0 END, 0.55)::DECIMAL(3,2) AS risk
FROM dim_loan l JOIN dim_customer c ON c.customer_id = l.customer_id
