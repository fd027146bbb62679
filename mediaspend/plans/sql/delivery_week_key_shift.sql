-- Classified cost whose calendar-year week key differs from the ISO key.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
k AS (
  SELECT d.advertiser_id, d.report_date, d.cost,
         (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS iso_key,
         (year(d.report_date) * 100 + week(d.report_date))::INTEGER AS compat_key
  FROM ad_delivery d JOIN lookup l ON d.product = l.product)
SELECT advertiser_id, report_date, iso_key, compat_key, COUNT(*)::BIGINT AS rows,
       COALESCE(SUM(cost), 0)::DECIMAL(28,2) AS cost
FROM k WHERE iso_key <> compat_key
GROUP BY 1, 2, 3, 4
