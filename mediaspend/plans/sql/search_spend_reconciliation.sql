-- Per advertiser and ISO year: redistributed and trend-neutral against original Search cost.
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
sa AS (
  SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
  FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
               SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
        FROM w)),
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
x AS (SELECT advertiser_id, iso_year, cost::DOUBLE AS original, distributed, CASE WHEN yadj = 0 THEN NULL ELSE adjusted * s / yadj END AS trend_neutral FROM n),
y AS (
  SELECT advertiser_id, iso_year::INTEGER AS iso_year, COUNT(*)::BIGINT AS weeks, SUM(original) AS original,
         CASE WHEN COUNT(distributed) = COUNT(*) THEN SUM(distributed) END AS distributed,
         CASE WHEN COUNT(trend_neutral) = COUNT(*) THEN SUM(trend_neutral) END AS trend_neutral
  FROM x GROUP BY 1, 2)
SELECT advertiser_id, iso_year, weeks, original, distributed, trend_neutral,
       distributed - original AS distributed_gap, trend_neutral - original AS trend_gap
FROM y
