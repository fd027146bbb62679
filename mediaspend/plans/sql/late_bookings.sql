-- Bookings recorded after their flight ended, per advertiser and flight year.
WITH l AS (
  SELECT advertiser_id, end_date, net_cost, date_diff('day', end_date, CAST(booked_at AS DATE)) AS delay
  FROM campaign_bookings WHERE end_date IS NOT NULL)
SELECT advertiser_id, year(end_date)::INTEGER AS flight_year, COUNT(*)::BIGINT AS bookings,
       COALESCE(SUM(net_cost), 0)::DECIMAL(28,2) AS net_cost, MAX(delay)::INTEGER AS max_delay_days
FROM l WHERE delay > 0
GROUP BY 1, 2
