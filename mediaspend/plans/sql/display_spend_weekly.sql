-- Display spend on the 200-week ISO spine, original and distributed, zero-filled.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
w AS (
  SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
         isoyear(d.report_date) AS iso_year,
         COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
  FROM ad_delivery d JOIN lookup l ON d.product = l.product
  WHERE l.media_type = 'Display'
  GROUP BY 1, 2, 3),
da AS (
  SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
  FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
               SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
        FROM w)),
spine AS (
  SELECT a.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
  FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) a
  CROSS JOIN (SELECT CAST(range AS DATE) AS d
              FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2021-10-26', INTERVAL 7 DAY)) r)
SELECT s.advertiser_id, s.year_week,
       COALESCE(da.cost::DOUBLE, 0) AS display_original,
       COALESCE(da.distributed, 0) AS display_distributed
FROM spine s LEFT JOIN da USING (advertiser_id, year_week)
