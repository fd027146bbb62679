-- One row per product whose lookup rows all carry the same media type.
SELECT product, MIN(media_type) AS media_type
FROM product_media
GROUP BY product
HAVING COUNT(DISTINCT media_type) = 1
