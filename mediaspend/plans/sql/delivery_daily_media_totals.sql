-- Daily cost, impressions and clicks per advertiser and media type.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1)
SELECT d.advertiser_id, d.report_date, l.media_type,
       COALESCE(SUM(d.cost), 0)::DECIMAL(28,2) AS cost,
       COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions,
       COALESCE(SUM(d.clicks), 0)::BIGINT AS clicks
FROM ad_delivery d JOIN lookup l ON d.product = l.product
GROUP BY 1, 2, 3
