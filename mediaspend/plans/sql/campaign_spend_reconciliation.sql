-- Per advertiser: booked cost of spreadable flights against the spread weekly total.
WITH b AS (
  SELECT *, (date_diff('day', start_date, end_date) + 1)::INTEGER AS n
  FROM campaign_bookings WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
d AS (
  SELECT booking_id, advertiser_id, channel, sub_channel, category, n AS days, day_index::INTEGER AS day_index,
         (insert_date + day_index::INTEGER) AS day, net_cost::DOUBLE / n AS daily_cost
  FROM (SELECT *, unnest(range(n)) AS day_index FROM b WHERE n > 0)),
wk AS (
  SELECT advertiser_id, (year(day) * 100 + floor((dayofyear(day) - 1) / 7) + 1)::INTEGER AS year_week, channel, sub_channel, category,
         COALESCE(SUM(daily_cost), 0)::DOUBLE AS weekly_investment
  FROM d GROUP BY 1, 2, 3, 4, 5),
sp AS (SELECT advertiser_id, SUM(weekly_investment) AS spread FROM wk GROUP BY 1),
bk AS (
  SELECT advertiser_id,
         COALESCE(SUM(net_cost) FILTER (WHERE date_diff('day', start_date, end_date) + 1 > 0), 0)::DOUBLE AS booked,
         COUNT(*) FILTER (WHERE start_date IS NULL OR end_date IS NULL
                          OR date_diff('day', start_date, end_date) + 1 < 0)::BIGINT AS invalid,
         COUNT(*) FILTER (WHERE date_diff('day', start_date, end_date) + 1 = 0)::BIGINT AS empty
  FROM campaign_bookings GROUP BY 1)
SELECT bk.advertiser_id, booked, COALESCE(spread, 0) AS spread, COALESCE(spread, 0) - booked AS gap,
       invalid, empty
FROM bk LEFT JOIN sp USING (advertiser_id)
