-- Exact repeated delivery rows per advertiser and export file, with the cost they add.
WITH g AS (
  SELECT advertiser_id, report_date, product, cost, impressions, clicks, campaign_name,
         export_file, loaded_at, COUNT(*) AS copies
  FROM ad_delivery
  GROUP BY ALL)
SELECT advertiser_id, export_file, SUM(copies)::BIGINT AS rows, COUNT(*)::BIGINT AS distinct_rows,
       COALESCE(SUM(CASE WHEN copies > 1 THEN cost * (copies - 1) END), 0)::DECIMAL(28,2) AS extra_cost
FROM g
GROUP BY 1, 2
HAVING SUM(copies) > COUNT(*)
