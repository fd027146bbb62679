-- The category table numbered 1..n in advertiser and week order, as read back from CSV.
WITH p AS (
  SELECT *,
         CASE WHEN COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false) THEN TRY_CAST(substr(week_label, 3, 4) AS INTEGER) END AS year,
         CASE WHEN COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false)
              THEN (TRY_CAST(substr(week_label, 3, 4) AS INTEGER) * 100
                    + TRY_CAST(substr(week_label, 1, 2) AS INTEGER))::INTEGER END AS year_week,
         CASE WHEN regexp_full_match(regexp_replace(trp30, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(trp30, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS trp_value
  FROM media_plan_weekly), a AS (SELECT * FROM p WHERE year_week IS NOT NULL AND media_type <> 'Mobil'), g AS (
  SELECT advertiser_id, year, media_type, media, year_week, category, sub_channel,
         SUM(spend) AS spend, SUM(trp_value) AS trp
  FROM a GROUP BY ALL),
gy AS (
  SELECT *, SUM(spend) OVER (PARTITION BY advertiser_id, year, media_type)::DOUBLE AS ys,
            SUM(trp) OVER (PARTITION BY advertiser_id, year, media_type) AS yt
  FROM g),
gd AS (SELECT *, CASE WHEN yt = 0 THEN NULL ELSE trp / yt * ys END AS distributed FROM gy),
lc AS (
  SELECT advertiser_id, year_week, category, sub_channel,
         CASE WHEN COUNT(distributed) = COUNT(*) THEN SUM(distributed) END AS distributed
  FROM gd GROUP BY 1, 2, 3, 4),
wide AS (SELECT advertiser_id, year_week,
         COALESCE(SUM(COALESCE(distributed, 0)) FILTER (WHERE category = 'brand'), 0) AS brand,
         COALESCE(SUM(COALESCE(distributed, 0)) FILTER (WHERE category = 'launch'), 0) AS launch,
         COALESCE(SUM(COALESCE(distributed, 0)) FILTER (WHERE category = 'promo'), 0) AS promo,
         COALESCE(SUM(COALESCE(distributed, 0)) FILTER (WHERE category = 'seasonal'), 0) AS seasonal,
         COALESCE(SUM(COALESCE(distributed, 0)) FILTER (WHERE category = 'tactical'), 0) AS tactical,
         COALESCE(SUM(COALESCE(distributed, 0)) FILTER (WHERE category = 'sponsorship'), 0) AS sponsorship
  FROM lc GROUP BY ALL),
spine AS (
  SELECT x.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
  FROM (SELECT DISTINCT advertiser_id FROM media_plan_weekly) x
  CROSS JOIN (SELECT CAST(range AS DATE) AS d
              FROM range(TIMESTAMP '2016-01-04', TIMESTAMP '2022-01-03', INTERVAL 7 DAY)) r)
SELECT (ROW_NUMBER() OVER (ORDER BY s.advertiser_id, s.year_week))::BIGINT AS row_number,
       s.advertiser_id, s.year_week, brand, launch, promo, seasonal, tactical, sponsorship
FROM spine s LEFT JOIN wide USING (advertiser_id, year_week)
