-- Mean net per line with and without a known promotion per category, and their exact half-up ratio.
WITH l AS (
  SELECT d.category, p.promotion_id IS NOT NULL AS hit, f.unit_price IS NOT NULL AS priced,
         f.quantity * CAST(f.unit_price AS DECIMAL(12,2))
           * (1 - COALESCE(CAST(p.discount_pct AS DECIMAL(4,3)), 0)) AS net
  FROM fact_sales f
  LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id
  LEFT JOIN dim_product d ON f.product_id = d.product_id
), g AS (
  SELECT category,
         COUNT(*) FILTER (WHERE hit) AS pl, COUNT(*) FILTER (WHERE NOT hit) AS ul,
         SUM(net) FILTER (WHERE hit) AS pn, COUNT(*) FILTER (WHERE hit AND priced) AS pc,
         SUM(net) FILTER (WHERE NOT hit) AS un, COUNT(*) FILTER (WHERE NOT hit AND priced) AS uc
  FROM l GROUP BY category
), i AS (
  SELECT *,
         CAST(abs(pn) * 100000 AS HUGEINT) AS pa, CAST(abs(un) * 100000 AS HUGEINT) AS ua,
         CAST(pc AS HUGEINT) * 100000 AS pb, CAST(uc AS HUGEINT) * 100000 AS ub
  FROM g
)
SELECT category, CAST(pl AS BIGINT) AS promoted_lines, CAST(ul AS BIGINT) AS unpromoted_lines,
       CASE WHEN pn IS NULL OR pc = 0 THEN NULL ELSE sign(pn) * ((2 * pa * 100 + pb) // (2 * pb)) / 100 END AS avg_promoted_line,
       CASE WHEN un IS NULL OR uc = 0 THEN NULL ELSE sign(un) * ((2 * ua * 100 + ub) // (2 * ub)) / 100 END AS avg_unpromoted_line,
       CASE WHEN pn IS NULL OR un IS NULL OR pc = 0 OR uc = 0 OR un = 0 THEN NULL
            ELSE sign(pn) * sign(un) * ((2 * pa * CAST(uc AS HUGEINT) * 10000 + ua * CAST(pc AS HUGEINT))
                                         // (2 * ua * CAST(pc AS HUGEINT))) / 10000 END AS lift
FROM i
ORDER BY category NULLS LAST
