WITH lookup AS (
    SELECT product, min(media_type) AS media_type FROM product_media
    GROUP BY product HAVING count(DISTINCT media_type) = 1
),
classified AS (
    SELECT d.*, l.media_type, isoyear(report_date) AS iso_year,
           (isoyear(report_date) * 100 + weekofyear(report_date))::INT AS year_week
    FROM ad_delivery d JOIN lookup l USING (product)
),
year_ends AS (
    SELECT isoyear(day) AS iso_year, max(day) AS last_day
    FROM (SELECT unnest(generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2049-12-31', INTERVAL 1 DAY))::DATE AS day)
    GROUP BY ALL
),
marked AS (
    SELECT c.*, loaded_at::DATE > last_day + 7 AS late FROM classified c JOIN year_ends USING (iso_year)
),
current_run AS (
    SELECT advertiser_id, media_type, year_week, iso_year, sum(impressions) AS impressions,
           count(*) FILTER (late) AS late_rows, coalesce(sum(cost) FILTER (late), 0) AS late_cost
    FROM marked GROUP BY ALL
),
published_run AS (
    SELECT advertiser_id, media_type, year_week, iso_year, sum(impressions) AS impressions
    FROM marked WHERE NOT late GROUP BY ALL
),
current_year AS (
    SELECT advertiser_id, media_type, iso_year, coalesce(sum(cost), 0)::DOUBLE AS cost, sum(impressions) AS impressions
    FROM marked GROUP BY ALL
),
published_year AS (
    SELECT advertiser_id, media_type, iso_year, coalesce(sum(cost), 0)::DOUBLE AS cost, sum(impressions) AS impressions
    FROM marked WHERE NOT late GROUP BY ALL
)
SELECT c.advertiser_id, c.media_type, c.year_week,
       CASE WHEN p.year_week IS NULL THEN 0
            ELSE coalesce(p.impressions, 0) / nullif(py.impressions, 0)::DOUBLE * py.cost END AS published,
       coalesce(c.impressions, 0) / nullif(cy.impressions, 0)::DOUBLE * cy.cost AS current,
       c.late_rows, c.late_cost
FROM current_run c
JOIN current_year cy USING (advertiser_id, media_type, iso_year)
LEFT JOIN published_run p USING (advertiser_id, media_type, year_week, iso_year)
LEFT JOIN published_year py USING (advertiser_id, media_type, iso_year)
