-- Interest weeks downloaded more than once.
SELECT advertiser_id, week_start, COUNT(*)::BIGINT AS rows,
       COUNT(DISTINCT retrieved_at)::BIGINT AS retrievals, COUNT(DISTINCT interest)::BIGINT AS "values",
       MIN(retrieved_at) AS first_retrieved, MAX(retrieved_at) AS last_retrieved
FROM search_trend
GROUP BY 1, 2
HAVING COUNT(*) > 1
