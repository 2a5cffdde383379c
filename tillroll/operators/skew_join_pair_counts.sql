-- Pairs of an inner self-join on store id for the five heaviest stores.
SELECT store_id, CAST(COUNT(*) * COUNT(*) AS BIGINT) AS pair_count FROM fact_sales
WHERE store_id IS NOT NULL GROUP BY store_id ORDER BY pair_count DESC, store_id LIMIT 5
