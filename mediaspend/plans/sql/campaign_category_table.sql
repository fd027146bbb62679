-- Block-week campaign spend, one column per category, on the 318 block weeks of 2016-2021.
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
wide AS (
  SELECT advertiser_id, year_week,
         COALESCE(SUM(weekly_investment) FILTER (WHERE category = 'brand'), 0) AS brand,
         COALESCE(SUM(weekly_investment) FILTER (WHERE category = 'launch'), 0) AS launch,
         COALESCE(SUM(weekly_investment) FILTER (WHERE category = 'promo'), 0) AS promo,
         COALESCE(SUM(weekly_investment) FILTER (WHERE category = 'seasonal'), 0) AS seasonal,
         COALESCE(SUM(weekly_investment) FILTER (WHERE category = 'tactical'), 0) AS tactical,
         COALESCE(SUM(weekly_investment) FILTER (WHERE category = 'sponsorship'), 0) AS sponsorship
  FROM wk GROUP BY 1, 2),
spine AS (
  SELECT a.advertiser_id, (y.range * 100 + w.range)::INTEGER AS year_week
  FROM (SELECT DISTINCT advertiser_id FROM campaign_bookings) a, range(2016, 2022) y, range(1, 54) w)
SELECT s.advertiser_id, s.year_week, brand, launch, promo, seasonal, tactical, sponsorship
FROM spine s LEFT JOIN wide USING (advertiser_id, year_week)
