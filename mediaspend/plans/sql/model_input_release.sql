-- The Search and video table on the repaired interest series, without advertiser-years that do not add up.
WITH valued AS (
    SELECT advertiser_id, search_term, geo, retrieved_at,
           date_trunc('week', week_start + 7)::DATE AS monday,
           CASE WHEN regexp_replace(interest, '^\s+|\s+$', '', 'g') = '<1' THEN 0.5
                WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN regexp_replace(interest, '^\s+|\s+$', '', 'g')::DOUBLE END AS value
    FROM search_trend
),
measured AS (
    SELECT advertiser_id, search_term, geo, monday, value
    FROM valued WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY advertiser_id, search_term, geo, monday
                               ORDER BY retrieved_at DESC, value DESC) = 1
),
spans AS (
    SELECT advertiser_id, search_term, geo, min(monday)::TIMESTAMP AS low, max(monday)::TIMESTAMP AS high
    FROM measured GROUP BY ALL
),
weeks AS (
    SELECT advertiser_id, search_term, geo, unnest(generate_series(low, high, INTERVAL 7 DAY))::DATE AS monday
    FROM spans
),
around AS (
    SELECT w.*, m.value,
           last_value(m.value IGNORE NULLS) OVER before AS low,
           last_value(CASE WHEN m.value IS NOT NULL THEN w.monday END IGNORE NULLS) OVER before AS low_day,
           first_value(m.value IGNORE NULLS) OVER after AS high,
           first_value(CASE WHEN m.value IS NOT NULL THEN w.monday END IGNORE NULLS) OVER after AS high_day
    FROM weeks w LEFT JOIN measured m USING (advertiser_id, search_term, geo, monday)
    WINDOW before AS (PARTITION BY w.advertiser_id, w.search_term, w.geo ORDER BY w.monday
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           after AS (PARTITION BY w.advertiser_id, w.search_term, w.geo ORDER BY w.monday
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
t AS (
  SELECT advertiser_id, (isoyear(monday) * 100 + weekofyear(monday))::INT AS year_week,
         sum(coalesce(value, low + (high - low) * (monday - low_day) / (high_day - low_day))) AS trend_index
  FROM around GROUP BY 1, 2),
lookup AS (
  SELECT product, MIN(media_type) AS media_type FROM product_media
  GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
w AS (
  SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
         isoyear(d.report_date) AS iso_year,
         COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
  FROM ad_delivery d JOIN lookup l ON d.product = l.product
  WHERE l.media_type = 'Search'
  GROUP BY 1, 2, 3),
wv AS (
  SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
         isoyear(d.report_date) AS iso_year,
         COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
  FROM ad_delivery d JOIN lookup l ON d.product = l.product
  WHERE l.media_type = 'WebTV'
  GROUP BY 1, 2, 3),
sa AS (
  SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
  FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
               SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
        FROM w)),
va AS (
  SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
  FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
               SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
        FROM wv)),
n AS (
  SELECT *, CASE WHEN COUNT(adjusted) OVER (PARTITION BY advertiser_id, iso_year)
                      = COUNT(*) OVER (PARTITION BY advertiser_id, iso_year)
                 THEN SUM(adjusted) OVER (PARTITION BY advertiser_id, iso_year) END AS yadj
  FROM (SELECT a.*, t.trend_index,
               CASE WHEN t.trend_index = 0 THEN NULL ELSE a.distributed / t.trend_index END AS adjusted
        FROM sa a LEFT JOIN t USING (advertiser_id, year_week))),
held AS (
  SELECT advertiser_id, iso_year FROM n WHERE distributed IS NULL OR yadj IS NULL OR yadj = 0
  UNION
  SELECT advertiser_id, iso_year FROM va WHERE distributed IS NULL),
spine AS (
  SELECT a.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
  FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) a
  CROSS JOIN (SELECT CAST(range AS DATE) AS d
              FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2021-10-26', INTERVAL 7 DAY)) r)
SELECT s.advertiser_id, s.year_week,
       COALESCE(n.cost::DOUBLE, 0) AS search_original,
       COALESCE(n.distributed, 0) AS search_distributed,
       COALESCE(CASE WHEN n.yadj = 0 THEN NULL ELSE n.adjusted * n.s / n.yadj END, 0) AS search_trend_neutral,
       COALESCE(va.cost::DOUBLE, 0) AS video_original,
       COALESCE(va.distributed, 0) AS video_distributed
FROM spine s
LEFT JOIN n USING (advertiser_id, year_week)
LEFT JOIN va USING (advertiser_id, year_week)
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.advertiser_id = s.advertiser_id AND h.iso_year = s.year_week // 100)
