WITH days AS (
    SELECT advertiser_id, channel, net_cost::DOUBLE / (end_date - start_date + 1) AS cost,
           unnest(generate_series(insert_date::TIMESTAMP, insert_date + (end_date - start_date) * INTERVAL 1 DAY,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM campaign_bookings
    WHERE end_date >= start_date AND channel IN (SELECT channel FROM media_type_channels)
),
booked AS (
    SELECT advertiser_id, (isoyear(day) * 100 + weekofyear(day))::INT AS year_week, channel,
           coalesce(sum(cost), 0) AS booked
    FROM days GROUP BY ALL
),
lookup AS (
    SELECT product, min(media_type) AS media_type FROM product_media
    GROUP BY product HAVING count(DISTINCT media_type) = 1
),
delivered AS (
    SELECT advertiser_id, (isoyear(report_date) * 100 + weekofyear(report_date))::INT AS year_week, channel,
           coalesce(sum(cost), 0)::DOUBLE AS delivered
    FROM ad_delivery JOIN lookup USING (product) JOIN media_type_channels USING (media_type)
    GROUP BY ALL
)
SELECT advertiser_id, year_week, channel, coalesce(booked, 0) AS booked, coalesce(delivered, 0) AS delivered,
       CASE WHEN delivered IS NULL THEN 'booked' WHEN booked IS NULL THEN 'delivered' ELSE 'both' END AS sides
FROM booked FULL JOIN delivered USING (advertiser_id, year_week, channel)
