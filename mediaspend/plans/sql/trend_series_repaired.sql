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
)
SELECT advertiser_id, search_term, geo, (isoyear(monday) * 100 + weekofyear(monday))::INT AS year_week,
       coalesce(value, low + (high - low) * (monday - low_day) / (high_day - low_day)) AS interest,
       CASE WHEN value IS NULL THEN 'filled' ELSE 'measured' END AS source
FROM around
