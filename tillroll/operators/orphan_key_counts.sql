-- Null, unmatched and matched lines for each foreign key of the fact.
WITH k AS (
  SELECT 'store_id' AS key_column, f.store_id AS v, s.store_id IS NOT NULL AS hit FROM fact_sales f LEFT JOIN dim_store s ON f.store_id = s.store_id
  UNION ALL SELECT 'product_id', f.product_id, d.product_id IS NOT NULL FROM fact_sales f LEFT JOIN dim_product d ON f.product_id = d.product_id
  UNION ALL SELECT 'customer_id', f.customer_id, c.customer_id IS NOT NULL FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  UNION ALL SELECT 'promotion_id', f.promotion_id, p.promotion_id IS NOT NULL FROM fact_sales f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
)
SELECT key_column,
       CAST(COUNT(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_lines,
       CAST(COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS unmatched_lines,
       CAST(COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS unmatched_keys,
       CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS matched_lines
FROM k GROUP BY key_column
