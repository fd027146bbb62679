-- Per advertiser: rows, non-Sunday week starts and Sundays missing between first and last week.
WITH a AS (
  SELECT advertiser_id, COUNT(*)::BIGINT AS rows,
         COUNT(*) FILTER (WHERE dayofweek(week_start) <> 0)::BIGINT AS non_sunday_rows,
         MIN(week_start) AS first_week, MAX(week_start) AS last_week
  FROM search_trend GROUP BY 1),
s AS (
  SELECT a.advertiser_id, COUNT(*) AS sundays
  FROM a, range(a.first_week::TIMESTAMP, a.last_week::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
  WHERE dayofweek(d) = 0 GROUP BY 1),
p AS (
  SELECT advertiser_id, COUNT(DISTINCT week_start) AS present
  FROM search_trend WHERE dayofweek(week_start) = 0 GROUP BY 1)
SELECT a.advertiser_id, a.rows, a.non_sunday_rows, a.first_week, a.last_week,
       (COALESCE(s.sundays, 0) - COALESCE(p.present, 0))::BIGINT AS missing_weeks
FROM a LEFT JOIN s USING (advertiser_id) LEFT JOIN p USING (advertiser_id)
