-- Repeated plan rows per workbook and sheet, with the spend they add.
WITH g AS (
  SELECT advertiser_id, source_file, sheet_name, week_label, media_type, media, category,
         sub_channel, spend, trp30, COUNT(*) AS copies
  FROM media_plan_weekly GROUP BY ALL)
SELECT advertiser_id, source_file, sheet_name, SUM(copies)::BIGINT AS rows, COUNT(*)::BIGINT AS distinct_rows,
       COALESCE(SUM(CASE WHEN copies > 1 THEN spend * (copies - 1) END), 0)::DECIMAL(28,2) AS extra_spend
FROM g GROUP BY 1, 2, 3
HAVING SUM(copies) > COUNT(*)
