-- Cost, impressions, clicks and CPM per advertiser, ISO year and media type.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
t AS (
  SELECT d.advertiser_id, isoyear(d.report_date)::INTEGER AS iso_year, l.media_type,
         COALESCE(SUM(d.cost), 0) AS cost,
         COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions,
         COALESCE(SUM(d.clicks), 0)::BIGINT AS clicks
  FROM ad_delivery d JOIN lookup l ON d.product = l.product
  GROUP BY 1, 2, 3)
SELECT advertiser_id, iso_year, media_type, cost::DOUBLE AS cost, impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL
            ELSE cost::DOUBLE / impressions::DOUBLE * 1000 END AS cpm
FROM t
