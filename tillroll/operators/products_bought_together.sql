-- Pairs of products in at least three common orders, with their lift.
WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_order_line WHERE quantity > 0),
s AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
t AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY ALL HAVING COUNT(*) >= 3
)
SELECT t.product_a, t.product_b, t.orders_together, sa.orders AS orders_a, sb.orders AS orders_b,
       CAST(t.orders_together * (SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE) / (sa.orders * sb.orders) AS lift
FROM t JOIN s sa ON sa.product_id = t.product_a JOIN s sb ON sb.product_id = t.product_b
