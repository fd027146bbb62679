-- Days and products delivered by two or more feeds (file name before the first '_').
SELECT advertiser_id, report_date, product,
       COUNT(DISTINCT split_part(export_file, '_', 1))::BIGINT AS feeds,
       COUNT(*)::BIGINT AS rows, COALESCE(SUM(cost), 0)::DECIMAL(28,2) AS cost
FROM ad_delivery
GROUP BY 1, 2, 3
HAVING COUNT(DISTINCT split_part(export_file, '_', 1)) > 1
