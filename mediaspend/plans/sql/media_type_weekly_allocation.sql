-- Weekly spend of every media type redistributed by impressions per ISO year.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
w AS (
  SELECT d.advertiser_id, l.media_type,
         (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
         isoyear(d.report_date) AS iso_year,
         COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
  FROM ad_delivery d JOIN lookup l ON d.product = l.product
  GROUP BY 1, 2, 3, 4),
y AS (
  SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, media_type, iso_year)::DOUBLE AS s,
            SUM(impressions) OVER (PARTITION BY advertiser_id, media_type, iso_year) AS i
  FROM w)
SELECT advertiser_id, media_type, year_week, cost::DOUBLE AS original, impressions,
       CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
FROM y
