-- The Search and video table as the legacy sheets compute it: calendar-year week key,
-- every lookup row joined, legacy trend key with hand patches and the 202-key spine.
WITH w AS (
  SELECT d.advertiser_id, l.media_type,
         (year(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
         year(d.report_date) AS iso_year,
         COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
  FROM ad_delivery d JOIN product_media l ON d.product = l.product
  WHERE l.media_type IN ('Search', 'WebTV')
  GROUP BY 1, 2, 3, 4),
a AS (
  SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
  FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, media_type, iso_year)::DOUBLE AS s,
               SUM(impressions) OVER (PARTITION BY advertiser_id, media_type, iso_year) AS i
        FROM w)),
k AS (
  SELECT advertiser_id,
         CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v,
         ((year(week_start) + CASE WHEN month(week_start) = 12 AND week(week_start) = 1 THEN 1 ELSE 0 END) * 100
          + week(week_start) + 1)::INTEGER AS raw_key
  FROM search_trend),
t AS (
  SELECT advertiser_id,
         CASE raw_key WHEN 201753 THEN 201801 WHEN 201853 THEN 201901
                      WHEN 201953 THEN 202001 WHEN 202154 THEN 202101 ELSE raw_key END AS year_week,
         COALESCE(SUM(v), 0)::DOUBLE AS trend_index
  FROM k GROUP BY 1, 2),
n AS (
  SELECT *, CASE WHEN COUNT(adjusted) OVER (PARTITION BY advertiser_id, iso_year)
                      = COUNT(*) OVER (PARTITION BY advertiser_id, iso_year)
                 THEN SUM(adjusted) OVER (PARTITION BY advertiser_id, iso_year) END AS yadj
  FROM (SELECT a.*, t.trend_index,
               CASE WHEN t.trend_index = 0 THEN NULL ELSE a.distributed / t.trend_index END AS adjusted
        FROM a LEFT JOIN t USING (advertiser_id, year_week)
        WHERE a.media_type = 'Search')),
v AS (SELECT * FROM a WHERE media_type = 'WebTV'),
spine AS (
  SELECT x.advertiser_id, y.k::INTEGER AS year_week
  FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) x
  CROSS JOIN (SELECT range AS k FROM range(201801, 201854) UNION ALL SELECT range FROM range(201901, 201954)
              UNION ALL SELECT range FROM range(202001, 202054) UNION ALL SELECT range FROM range(202101, 202144)) y)
SELECT s.advertiser_id, s.year_week,
       COALESCE(n.cost::DOUBLE, 0) AS search_original,
       COALESCE(n.distributed, 0) AS search_distributed,
       COALESCE(CASE WHEN n.yadj = 0 THEN NULL ELSE n.adjusted * n.s / n.yadj END, 0) AS search_trend_neutral,
       COALESCE(v.cost::DOUBLE, 0) AS video_original,
       COALESCE(v.distributed, 0) AS video_distributed
FROM spine s
LEFT JOIN n USING (advertiser_id, year_week)
LEFT JOIN v USING (advertiser_id, year_week)
