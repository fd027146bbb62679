-- Sum of interest per advertiser and the legacy 'ISO week + 1' key with hand patches.
WITH k AS (
  SELECT advertiser_id, CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v,
         ((year(week_start) + CASE WHEN month(week_start) = 12 AND week(week_start) = 1 THEN 1 ELSE 0 END) * 100
          + week(week_start) + 1)::INTEGER AS raw_key
  FROM search_trend),
p AS (
  SELECT advertiser_id, v,
         CASE raw_key WHEN 201753 THEN 201801 WHEN 201853 THEN 201901
                      WHEN 201953 THEN 202001 WHEN 202154 THEN 202101 ELSE raw_key END AS year_week
  FROM k)
SELECT advertiser_id, year_week::INTEGER AS year_week, COALESCE(SUM(v), 0)::DOUBLE AS trend_index
FROM p GROUP BY 1, 2
