-- Every delivered line with the first failed rule as its reject reason.
WITH l AS (
  SELECT f.*,
         s.store_id IS NOT NULL AS store_ok, d.product_id IS NOT NULL AS product_ok,
         p.promotion_id IS NOT NULL AS promo_ok,
         ROW_NUMBER() OVER (PARTITION BY f.transaction_id ORDER BY f.ingested_at) AS arrival
  FROM fact_sales f
  LEFT JOIN dim_store s ON f.store_id = s.store_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
)
SELECT transaction_id, store_id, product_id, customer_id, promotion_id, quantity, unit_price,
       transaction_ts, transaction_date, ingested_at,
       CASE WHEN store_id IS NULL THEN 'missing_store'
            WHEN NOT store_ok THEN 'unknown_store'
            WHEN NOT product_ok THEN 'unknown_product'
            WHEN promotion_id IS NOT NULL AND NOT promo_ok THEN 'unknown_promotion'
            WHEN quantity < 1 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
            WHEN transaction_date IS DISTINCT FROM CAST(timezone('UTC', transaction_ts) AS DATE) THEN 'date_mismatch'
            WHEN arrival > 1 THEN 'duplicate'
       END AS reject_reason
FROM l
