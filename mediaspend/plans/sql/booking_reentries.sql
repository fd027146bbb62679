-- Groups of bookings equal in every column except the booking id.
SELECT MIN(booking_id) AS first_booking_id, advertiser_id, COUNT(*)::BIGINT AS copies, net_cost,
       ((COUNT(*) - 1) * net_cost)::DECIMAL(38,2) AS extra_cost
FROM campaign_bookings
GROUP BY advertiser_id, channel, sub_channel, category, campaign_title, start_date, end_date,
         insert_date, net_cost, booked_at
HAVING COUNT(*) > 1
