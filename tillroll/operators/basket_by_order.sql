-- Lines, products, units and net value per till order, first deliveries only.
WITH once AS (
  SELECT * FROM fact_order_line
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) = 1
)
SELECT o.order_id, COUNT(*) AS lines, COUNT(DISTINCT o.product_id) AS products,
       CAST(SUM(o.quantity) AS BIGINT) AS units,
       CAST(ROUND(SUM(o.quantity * CAST(o.unit_price AS DECIMAL(12,2))
            * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0))), 2) AS DOUBLE) AS basket_value
FROM once o LEFT JOIN dim_promotion p ON o.promotion_id = p.promotion_id
GROUP BY o.order_id
