-- Every interest row with its numeric value and the spend week it measures.
SELECT advertiser_id, week_start, (isoyear(week_start + 7) * 100 + week(week_start + 7))::INTEGER AS year_week,
       CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS interest_value, retrieved_at
FROM search_trend
