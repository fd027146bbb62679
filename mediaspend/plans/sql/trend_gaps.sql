-- Search weeks without an interest row ('missing') or with an index summing to 0 ('zero').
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
t AS (
  SELECT advertiser_id, (isoyear(week_start + 7) * 100 + week(week_start + 7))::INTEGER AS year_week,
         COALESCE(SUM(CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0)::DOUBLE AS trend_index, COUNT(*)::BIGINT AS rows
  FROM search_trend GROUP BY 1, 2)
SELECT w.advertiser_id, w.year_week, w.iso_year::INTEGER AS iso_year,
       CASE WHEN t.trend_index IS NULL THEN 'missing' ELSE 'zero' END AS reason,
       w.cost::DOUBLE AS search_cost
FROM w LEFT JOIN t USING (advertiser_id, year_week)
WHERE t.trend_index IS NULL OR t.trend_index = 0
