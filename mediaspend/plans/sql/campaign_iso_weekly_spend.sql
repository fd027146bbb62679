-- Spend per advertiser, ISO week, channel, sub-channel and category.
WITH b AS (
  SELECT *, (date_diff('day', start_date, end_date) + 1)::INTEGER AS n
  FROM campaign_bookings WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
d AS (
  SELECT booking_id, advertiser_id, channel, sub_channel, category, n AS days, day_index::INTEGER AS day_index,
         (insert_date + day_index::INTEGER) AS day, net_cost::DOUBLE / n AS daily_cost
  FROM (SELECT *, unnest(range(n)) AS day_index FROM b WHERE n > 0))
SELECT advertiser_id, (isoyear(day) * 100 + week(day))::INTEGER AS year_week, channel, sub_channel, category,
       COALESCE(SUM(daily_cost), 0)::DOUBLE AS weekly_investment
FROM d GROUP BY 1, 2, 3, 4, 5
