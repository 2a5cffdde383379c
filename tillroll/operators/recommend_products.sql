-- Five products per customer that go best with what they bought and are new to them.
WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_order_line WHERE quantity > 0),
s AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
l AS (
  SELECT x.product_id AS bought, y.product_id, COUNT(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY ALL HAVING COUNT(*) >= 3
),
d AS (
  SELECT l.bought, l.product_id, l.together / sx.orders AS strength
  FROM l JOIN s sx ON sx.product_id = l.bought JOIN s sy ON sy.product_id = l.product_id
  WHERE l.together * (SELECT COUNT(DISTINCT order_id) FROM b) >= 2 * sx.orders * sy.orders
),
owned AS (SELECT DISTINCT customer_id, product_id FROM fact_order_line WHERE quantity > 0 AND customer_id IS NOT NULL),
best AS (
  SELECT o.customer_id, d.product_id, d.strength AS score, d.bought AS because_of
  FROM owned o JOIN d ON d.bought = o.product_id
  WHERE NOT EXISTS (SELECT 1 FROM owned h WHERE h.customer_id = o.customer_id AND h.product_id = d.product_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY o.customer_id, d.product_id ORDER BY d.strength DESC, d.bought) = 1
)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score, because_of
FROM best QUALIFY rank <= 5
