-- Products listed more than once, with row and distinct media-type counts.
SELECT product, COUNT(*)::BIGINT AS lookup_rows, COUNT(DISTINCT media_type)::BIGINT AS media_types
FROM product_media
GROUP BY product
HAVING COUNT(*) > 1
