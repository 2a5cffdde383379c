-- Sales lines without the card numbers of customers who bought nothing for more than 180 days.
WITH d AS (
  SELECT customer_id, transaction_date AS day FROM fact_sales
  UNION ALL SELECT customer_id, CAST(ordered_at AT TIME ZONE 'UTC' AS DATE) FROM fact_order_line
),
f AS (
  SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING DATE_DIFF('day', MAX(day), (SELECT MAX(day) FROM d)) > 180
)
SELECT s.transaction_id, s.store_id, s.product_id, CASE WHEN f.customer_id IS NULL THEN s.customer_id END AS customer_id,
       s.promotion_id, s.quantity, s.unit_price, s.transaction_ts, s.transaction_date, s.ingested_at
FROM fact_sales s LEFT JOIN f ON f.customer_id = s.customer_id
