-- Latest sale date in the fact.
SELECT MAX(transaction_date) AS snapshot_date FROM fact_sales
