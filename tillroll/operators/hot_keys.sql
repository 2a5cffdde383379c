-- Five stores with the most lines, ties by id with null last.
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS row_count FROM fact_sales
GROUP BY store_id ORDER BY row_count DESC, store_id NULLS LAST LIMIT 5
