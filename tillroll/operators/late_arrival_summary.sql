-- Lines, late lines (lag over a day), exact half-up late share and largest lag per sale date.
WITH l AS (
  SELECT transaction_date, epoch(ingested_at) - epoch(transaction_ts) AS lag FROM fact_sales
), g AS (
  SELECT transaction_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lag > 86400) AS late, MAX(lag) AS mx
  FROM l GROUP BY transaction_date
)
SELECT transaction_date, CAST(lines AS BIGINT) AS lines, CAST(late AS BIGINT) AS late_lines,
       ((2 * CAST(late AS HUGEINT) * 10000 + lines) // (2 * lines)) / 10000 AS late_share,
       CAST(mx AS BIGINT) AS max_lag_seconds
FROM g ORDER BY transaction_date
