-- Planned spend per advertiser, media type, outlet and week, without mobile.
WITH p AS (
  SELECT *,
         CASE WHEN COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false) THEN TRY_CAST(substr(week_label, 3, 4) AS INTEGER) END AS year,
         CASE WHEN COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false)
              THEN (TRY_CAST(substr(week_label, 3, 4) AS INTEGER) * 100
                    + TRY_CAST(substr(week_label, 1, 2) AS INTEGER))::INTEGER END AS year_week,
         CASE WHEN regexp_full_match(regexp_replace(trp30, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(trp30, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS trp_value
  FROM media_plan_weekly), a AS (SELECT * FROM p WHERE year_week IS NOT NULL AND media_type <> 'Mobil')
SELECT advertiser_id, media_type, media, year_week, COALESCE(SUM(spend), 0)::DECIMAL(28,2) AS spend
FROM a GROUP BY 1, 2, 3, 4
