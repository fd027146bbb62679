-- Trend-neutral Search spend against the index keyed by the following ISO week and by the legacy key.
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
v AS (
  SELECT advertiser_id, week_start,
         CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
  FROM search_trend),
t AS (
  SELECT advertiser_id, (isoyear(week_start + 7) * 100 + week(week_start + 7))::INTEGER AS year_week,
         COALESCE(SUM(v), 0)::DOUBLE AS trend_index
  FROM v GROUP BY 1, 2),
k AS (
  SELECT advertiser_id, v,
         ((year(week_start) + CASE WHEN month(week_start) = 12 AND week(week_start) = 1 THEN 1 ELSE 0 END) * 100
          + week(week_start) + 1)::INTEGER AS raw_key
  FROM v),
tl AS (
  SELECT advertiser_id,
         CASE raw_key WHEN 201753 THEN 201801 WHEN 201853 THEN 201901
                      WHEN 201953 THEN 202001 WHEN 202154 THEN 202101 ELSE raw_key END AS year_week,
         COALESCE(SUM(v), 0)::DOUBLE AS trend_index_legacy
  FROM k GROUP BY 1, 2),
j AS (
  SELECT a.*, t.trend_index, tl.trend_index_legacy,
         CASE WHEN t.trend_index = 0 THEN NULL ELSE a.distributed / t.trend_index END AS adj,
         CASE WHEN tl.trend_index_legacy = 0 THEN NULL ELSE a.distributed / tl.trend_index_legacy END AS adj_l
  FROM sa a LEFT JOIN t USING (advertiser_id, year_week) LEFT JOIN tl USING (advertiser_id, year_week)),
n AS (
  SELECT *,
         CASE WHEN COUNT(adj) OVER y = COUNT(*) OVER y THEN SUM(adj) OVER y END AS yadj,
         CASE WHEN COUNT(adj_l) OVER y = COUNT(*) OVER y THEN SUM(adj_l) OVER y END AS yadj_l
  FROM j WINDOW y AS (PARTITION BY advertiser_id, iso_year)),
r AS (
  SELECT *, CASE WHEN yadj = 0 THEN NULL ELSE adj * s / yadj END AS trend_neutral,
            CASE WHEN yadj_l = 0 THEN NULL ELSE adj_l * s / yadj_l END AS trend_neutral_legacy
  FROM n)
SELECT advertiser_id, year_week, iso_year::INTEGER AS iso_year, distributed, trend_index, trend_index_legacy,
       trend_neutral, trend_neutral_legacy, trend_neutral_legacy - trend_neutral AS difference
FROM r
