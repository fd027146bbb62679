-- Per advertiser: spine weeks with Search, video and index rows; off-spine delivery weeks.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
t AS (
  SELECT advertiser_id, (isoyear(week_start + 7) * 100 + week(week_start + 7))::INTEGER AS year_week,
         COALESCE(SUM(CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0)::DOUBLE AS trend_index, COUNT(*)::BIGINT AS rows
  FROM search_trend GROUP BY 1, 2),
spine AS (
  SELECT a.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
  FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) a
  CROSS JOIN (SELECT CAST(range AS DATE) AS d
              FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2021-10-26', INTERVAL 7 DAY)) r),
c AS (
  SELECT DISTINCT d.advertiser_id, l.media_type,
         (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week
  FROM ad_delivery d JOIN lookup l ON d.product = l.product),
keys AS (SELECT DISTINCT year_week FROM spine)
SELECT a.advertiser_id,
  (SELECT COUNT(DISTINCT year_week) FROM c WHERE c.advertiser_id = a.advertiser_id
     AND media_type = 'Search' AND year_week IN (SELECT year_week FROM keys))::BIGINT AS search_weeks,
  (SELECT COUNT(DISTINCT year_week) FROM c WHERE c.advertiser_id = a.advertiser_id
     AND media_type = 'WebTV' AND year_week IN (SELECT year_week FROM keys))::BIGINT AS video_weeks,
  (SELECT COUNT(*) FROM t WHERE t.advertiser_id = a.advertiser_id
     AND year_week IN (SELECT year_week FROM keys))::BIGINT AS trend_weeks,
  (SELECT COUNT(DISTINCT year_week) FROM c WHERE c.advertiser_id = a.advertiser_id
     AND year_week NOT IN (SELECT year_week FROM keys))::BIGINT AS off_spine_weeks
FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) a
