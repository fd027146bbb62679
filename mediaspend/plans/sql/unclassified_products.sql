-- Delivery products without a unique media type, with what they carry.
WITH lookup AS (
  SELECT product FROM product_media GROUP BY product HAVING COUNT(DISTINCT media_type) = 1)
SELECT advertiser_id, product, COUNT(*)::BIGINT AS rows,
       COALESCE(SUM(cost), 0)::DECIMAL(28,2) AS cost,
       COALESCE(SUM(impressions), 0)::BIGINT AS impressions,
       MIN(report_date) AS first_date, MAX(report_date) AS last_date
FROM ad_delivery
WHERE product NOT IN (SELECT product FROM lookup)
GROUP BY advertiser_id, product
