-- Plan rows whose week label or rating points cannot be read, with the first reason.
WITH r AS (
  SELECT advertiser_id, source_file, sheet_name, week_label, trp30,
         CASE WHEN NOT COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false) THEN 'bad_week'
              WHEN trp30 IS NULL OR regexp_replace(trp30, '^\s+|\s+$', '', 'g') = '' THEN 'missing_trp'
              WHEN NOT regexp_full_match(regexp_replace(trp30, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_trp'
         END AS reason
  FROM media_plan_weekly)
SELECT * FROM r WHERE reason IS NOT NULL
