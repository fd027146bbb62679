-- Weekly totals with the calendar-year week key and every lookup row joined.
SELECT d.advertiser_id, l.media_type,
       (year(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
       year(d.report_date)::INTEGER AS year,
       COALESCE(SUM(d.cost), 0)::DECIMAL(28,2) AS cost,
       COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
FROM ad_delivery d JOIN product_media l ON d.product = l.product
GROUP BY 1, 2, 3, 4
