-- Read back from CSV: search and video series on the 200-week ISO spine of every delivering advertiser.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
w AS (
  SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
         isoyear(d.report_date) AS iso_year,
         COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
  FROM ad_delivery d JOIN lookup l ON d.product = l.product
  WHERE l.media_type = 'Search'
  GROUP BY 1, 2, 3),
wv AS (
  SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
         isoyear(d.report_date) AS iso_year,
         COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
  FROM ad_delivery d JOIN lookup l ON d.product = l.product
  WHERE l.media_type = 'WebTV'
  GROUP BY 1, 2, 3),
sa AS (
  SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
  FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
               SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
        FROM w)),
va AS (
  SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
  FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
               SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
        FROM wv)),
t AS (
  SELECT advertiser_id, (isoyear(week_start + 7) * 100 + week(week_start + 7))::INTEGER AS year_week,
         COALESCE(SUM(CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0)::DOUBLE AS trend_index, COUNT(*)::BIGINT AS rows
  FROM search_trend GROUP BY 1, 2),
n AS (
  SELECT *, CASE WHEN COUNT(adjusted) OVER (PARTITION BY advertiser_id, iso_year)
                      = COUNT(*) OVER (PARTITION BY advertiser_id, iso_year)
                 THEN SUM(adjusted) OVER (PARTITION BY advertiser_id, iso_year) END AS yadj
  FROM (SELECT a.*, t.trend_index,
               CASE WHEN t.trend_index = 0 THEN NULL ELSE a.distributed / t.trend_index END AS adjusted
        FROM sa a LEFT JOIN t USING (advertiser_id, year_week))),
spine AS (
  SELECT a.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
  FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) a
  CROSS JOIN (SELECT CAST(range AS DATE) AS d
              FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2021-10-26', INTERVAL 7 DAY)) r)
SELECT s.advertiser_id, s.year_week,
       COALESCE(n.cost::DOUBLE, 0) AS search_original,
       COALESCE(n.distributed, 0) AS search_distributed,
       COALESCE(CASE WHEN n.yadj = 0 THEN NULL ELSE n.adjusted * n.s / n.yadj END, 0) AS search_trend_neutral,
       COALESCE(va.cost::DOUBLE, 0) AS video_original,
       COALESCE(va.distributed, 0) AS video_distributed
FROM spine s
LEFT JOIN n USING (advertiser_id, year_week)
LEFT JOIN va USING (advertiser_id, year_week)
