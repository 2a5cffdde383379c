-- Known buying customers per stored tier, those signed up after their first purchase, and their share.
WITH f AS (
  SELECT customer_id, MIN(transaction_date) AS fp FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), g AS (
  SELECT c.loyalty_tier, COUNT(*) AS n, COUNT(*) FILTER (WHERE c.signup_date > f.fp) AS late,
         COUNT(*) FILTER (WHERE c.signup_date IS NULL) AS missing
  FROM f JOIN dim_customer c ON f.customer_id = c.customer_id
  GROUP BY c.loyalty_tier
)
SELECT loyalty_tier, CAST(n AS BIGINT) AS buying_customers, CAST(late AS BIGINT) AS signup_after_purchase,
       CAST(missing AS BIGINT) AS missing_signup,
       ((2 * CAST(late AS HUGEINT) * 10000 + n) // (2 * n)) / 10000 AS share
FROM g ORDER BY loyalty_tier NULLS LAST
