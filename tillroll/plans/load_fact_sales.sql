-- The stored sales table holds every delivered line exactly once.
SELECT transaction_id, store_id, product_id, customer_id, promotion_id, quantity, unit_price,
       transaction_ts, transaction_date, ingested_at
FROM fact_sales
