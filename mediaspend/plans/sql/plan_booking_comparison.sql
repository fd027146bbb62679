-- Planned against booked spend per advertiser, ISO week and channel.
WITH p AS (
  SELECT advertiser_id, media_type AS channel, spend,
         CASE WHEN COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false)
              THEN (TRY_CAST(substr(week_label, 3, 4) AS INTEGER) * 100
                    + TRY_CAST(substr(week_label, 1, 2) AS INTEGER))::INTEGER END AS year_week
  FROM media_plan_weekly),
planned AS (
  SELECT advertiser_id, year_week, channel, COALESCE(SUM(spend), 0)::DOUBLE AS planned
  FROM p WHERE year_week IS NOT NULL GROUP BY 1, 2, 3),
b AS (
  SELECT *, (date_diff('day', start_date, end_date) + 1)::INTEGER AS n
  FROM campaign_bookings WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
d AS (
  SELECT advertiser_id, channel, (insert_date + day_index::INTEGER) AS day, net_cost::DOUBLE / n AS daily_cost
  FROM (SELECT *, unnest(range(n)) AS day_index FROM b WHERE n > 0)),
booked AS (
  SELECT advertiser_id, (isoyear(day) * 100 + week(day))::INTEGER AS year_week, channel,
         COALESCE(SUM(daily_cost), 0)::DOUBLE AS booked
  FROM d GROUP BY 1, 2, 3)
SELECT COALESCE(p.advertiser_id, b.advertiser_id) AS advertiser_id,
       COALESCE(p.year_week, b.year_week) AS year_week,
       COALESCE(p.channel, b.channel) AS channel,
       COALESCE(p.planned, 0) AS planned, COALESCE(b.booked, 0) AS booked,
       COALESCE(b.booked, 0) - COALESCE(p.planned, 0) AS difference,
       CASE WHEN p.advertiser_id IS NULL THEN 'booking_only'
            WHEN b.advertiser_id IS NULL THEN 'plan_only' ELSE 'both' END AS status
FROM planned p FULL OUTER JOIN booked b
  ON p.advertiser_id = b.advertiser_id AND p.year_week = b.year_week AND p.channel = b.channel
