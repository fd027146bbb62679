-- Sum of interest per advertiser and spend week (week_start + 7 days, ISO key).
WITH t AS (
  SELECT advertiser_id, (isoyear(week_start + 7) * 100 + week(week_start + 7))::INTEGER AS year_week,
         COALESCE(SUM(CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0)::DOUBLE AS trend_index, COUNT(*)::BIGINT AS rows
  FROM search_trend GROUP BY 1, 2)
SELECT advertiser_id, year_week, trend_index, rows FROM t
