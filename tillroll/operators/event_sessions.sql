-- Visits: a pause of 30 minutes or more starts the next one.
WITH e AS (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM e),
s AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR ts >= before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM g
)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM s GROUP BY user_id, visit
