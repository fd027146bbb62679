-- Per advertiser, year and media type: planned spend against the TRP-allocated total.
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
r AS (
  SELECT advertiser_id, year, media_type, MIN(ys) AS planned, MIN(yt) AS trp,
         CASE WHEN MIN(yt) = 0 THEN NULL ELSE SUM(distributed) END AS allocated
  FROM gd GROUP BY 1, 2, 3)
SELECT advertiser_id, year, media_type, planned, trp, allocated, allocated - planned AS gap FROM r
