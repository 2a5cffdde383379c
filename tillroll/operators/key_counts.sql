-- Sales lines per store id, the null id forming one group.
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS row_count FROM fact_sales GROUP BY store_id
