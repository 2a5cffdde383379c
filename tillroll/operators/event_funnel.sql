-- Users per day whose view led to a later click and a purchase after it, within 24 hours.
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts, CAST(ts AS DATE) AS entry_date FROM e WHERE event_type = 'view'),
c AS (
  SELECT v.user_id, v.ts, v.entry_date, MIN(k.ts) AS clicked FROM v JOIN e k
    ON k.user_id = v.user_id AND k.event_type = 'click' AND k.ts > v.ts AND k.ts <= v.ts + INTERVAL 24 HOUR
  GROUP BY v.user_id, v.ts, v.entry_date
),
p AS (
  SELECT DISTINCT c.user_id, c.entry_date FROM c JOIN e b
    ON b.user_id = c.user_id AND b.event_type = 'purchase' AND b.ts > c.clicked AND b.ts <= c.ts + INTERVAL 24 HOUR
),
n AS (
  SELECT entry_date, 1 AS step, user_id FROM v UNION ALL
  SELECT entry_date, 2 AS step, user_id FROM c UNION ALL
  SELECT entry_date, 3 AS step, user_id FROM p
),
d AS (SELECT DISTINCT entry_date FROM v),
s AS (SELECT 1 AS step, 'view' AS event_type UNION ALL SELECT 2, 'click' UNION ALL SELECT 3, 'purchase')
SELECT d.entry_date, CAST(s.step AS INTEGER) AS step, s.event_type, COUNT(DISTINCT n.user_id) AS users
FROM d CROSS JOIN s LEFT JOIN n ON n.entry_date = d.entry_date AND n.step = s.step
GROUP BY d.entry_date, s.step, s.event_type
