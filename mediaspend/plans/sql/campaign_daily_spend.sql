-- One row per valid booking and flight day, dated from the insert date.
WITH b AS (
  SELECT *, (date_diff('day', start_date, end_date) + 1)::INTEGER AS n
  FROM campaign_bookings WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
d AS (
  SELECT booking_id, advertiser_id, channel, sub_channel, category, n AS days, day_index::INTEGER AS day_index,
         (insert_date + day_index::INTEGER) AS day, net_cost::DOUBLE / n AS daily_cost
  FROM (SELECT *, unnest(range(n)) AS day_index FROM b WHERE n > 0))
SELECT booking_id, advertiser_id, day, day_index, days, daily_cost, channel, sub_channel, category FROM d
