-- Every sales line with its dimension attributes and the five rounded measures.
WITH l AS (
  SELECT f.*, s.country, s.region, s.store_type, d.category, d.brand, d.unit_cost, c.loyalty_tier,
         p.promotion_type, p.discount_pct,
         ROUND(f.quantity * CAST(f.unit_price AS DECIMAL(12,2)), 2) AS g,
         ROUND(f.quantity * CAST(d.unit_cost AS DECIMAL(12,2)), 2) AS k,
         COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0) AS r
  FROM fact_sales f
  LEFT JOIN dim_store s ON f.store_id = s.store_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
), m AS (SELECT *, ROUND(g * r, 2) AS dsc FROM l),
n AS (SELECT *, ROUND(g - dsc, 2) AS net FROM m)
SELECT transaction_id, store_id, product_id, customer_id, promotion_id, quantity, unit_price,
       transaction_ts, transaction_date, ingested_at, country, region, store_type, category, brand,
       unit_cost, loyalty_tier, promotion_type, discount_pct,
       CAST(g AS DOUBLE) AS gross_revenue, CAST(k AS DOUBLE) AS cost, CAST(dsc AS DOUBLE) AS discount_amount,
       CAST(net AS DOUBLE) AS net_revenue, CAST(ROUND(net - k, 2) AS DOUBLE) AS gross_margin
FROM n
