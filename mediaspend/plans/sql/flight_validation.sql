-- Bookings whose flight gives no days or no cost, with the first reason that applies.
WITH b AS (
  SELECT booking_id, advertiser_id, net_cost, (date_diff('day', start_date, end_date) + 1)::INTEGER AS days,
         start_date IS NULL OR end_date IS NULL AS missing
  FROM campaign_bookings)
SELECT booking_id, advertiser_id,
       CASE WHEN missing THEN 'missing_dates' WHEN days < 0 THEN 'end_before_start'
            WHEN days = 0 THEN 'empty_flight' ELSE 'missing_cost' END AS reason,
       days
FROM b WHERE missing OR days <= 0 OR net_cost IS NULL
