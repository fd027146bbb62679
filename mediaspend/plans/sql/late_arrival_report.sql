-- Rows loaded more than seven days after their report date, per ISO year.
WITH l AS (
  SELECT advertiser_id, report_date, cost,
         date_diff('day', report_date, CAST(loaded_at AS DATE)) AS lag
  FROM ad_delivery)
SELECT advertiser_id, isoyear(report_date)::INTEGER AS iso_year, COUNT(*)::BIGINT AS rows,
       COALESCE(SUM(cost), 0)::DECIMAL(28,2) AS cost, MAX(lag)::INTEGER AS max_lag_days
FROM l WHERE lag > 7
GROUP BY 1, 2
