-- Returned lines with the customer's latest purchase of the product in the 30 days before.
WITH l AS (
  SELECT DISTINCT 'sales' AS source, transaction_id AS line_id, 0 AS line_no, customer_id, product_id, quantity, transaction_ts AS made_at FROM fact_sales
  UNION ALL
  SELECT DISTINCT 'orders' AS source, order_id, line_no, customer_id, product_id, quantity, ordered_at FROM fact_order_line
),
r AS (SELECT * FROM l WHERE quantity < 0),
p AS (SELECT * FROM l WHERE quantity > 0),
m AS (
  SELECT r.*, p.source AS purchase_source, p.line_id AS purchase_line_id, p.line_no AS purchase_line_no,
         ROW_NUMBER() OVER (PARTITION BY r.source, r.line_id, r.line_no
           ORDER BY p.made_at DESC NULLS LAST, p.source DESC, p.line_id DESC, p.line_no DESC) AS place
  FROM r LEFT JOIN p ON p.customer_id = r.customer_id AND p.product_id = r.product_id
    AND p.made_at < r.made_at AND p.made_at >= r.made_at - INTERVAL 30 DAY
)
SELECT source, line_id, CAST(line_no AS INTEGER) AS line_no, customer_id, product_id, purchase_source, purchase_line_id,
       CAST(purchase_line_no AS INTEGER) AS purchase_line_no
FROM m WHERE place = 1
