-- Lines per sale date, each date stored in one file.
SELECT transaction_date, CAST(COUNT(*) AS BIGINT) AS lines, CAST(1 AS INTEGER) AS files
FROM fact_sales GROUP BY transaction_date ORDER BY transaction_date
