-- One row per transaction id carrying its earliest ingested_at.
SELECT transaction_id, store_id, product_id, customer_id, promotion_id, quantity, unit_price,
       transaction_ts, transaction_date, ingested_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM fact_sales
) WHERE rn = 1
