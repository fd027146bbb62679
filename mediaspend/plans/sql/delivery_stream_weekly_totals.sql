-- Weekly totals kept by the delivery stream: cost, impressions and rows per advertiser,
-- media type and ISO week over every delivery row, however late it arrived.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1)
SELECT d.advertiser_id, l.media_type,
       (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
       COALESCE(SUM(d.cost), 0)::DECIMAL(28,2) AS cost,
       COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions,
       COUNT(*)::BIGINT AS rows
FROM ad_delivery d JOIN lookup l ON d.product = l.product
GROUP BY 1, 2, 3
