-- Every delivery row with its unique media type (NULL if none) and ISO week key.
WITH lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1)
SELECT d.advertiser_id, d.report_date, d.product, l.media_type,
       (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
       isoyear(d.report_date)::INTEGER AS iso_year, d.cost, d.impressions
FROM ad_delivery d LEFT JOIN lookup l ON d.product = l.product
