-- income_band_recheck: the same result stated in SQL (DuckDB dialect); tests compare the Spark query with it.
SELECT customer_id, income, income_band, expected_band FROM (
    SELECT customer_id, income, income_band,
           CASE WHEN income IS NULL THEN 'Unknown' WHEN income < 25000 THEN '<25k' WHEN income < 50000 THEN '25k-50k'
                WHEN income < 75000 THEN '50k-75k' WHEN income < 100000 THEN '75k-100k' ELSE '100k+' END AS expected_band
    FROM dim_customer
) WHERE income_band IS DISTINCT FROM expected_band
