-- Per export file: rows, advertisers, date and load ranges, cost and NULL-cost rows.
SELECT export_file, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT advertiser_id)::BIGINT AS advertisers,
       MIN(report_date) AS first_date, MAX(report_date) AS last_date,
       MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded,
       COALESCE(SUM(cost), 0)::DECIMAL(28,2) AS cost,
       COUNT(*) FILTER (WHERE cost IS NULL)::BIGINT AS null_cost_rows
FROM ad_delivery
GROUP BY export_file
