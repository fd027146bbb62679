-- Change in cost per thousand impressions, split into prices and product mix.
WITH lookup AS (
    SELECT product, min(media_type) AS media_type FROM product_media
    GROUP BY product HAVING count(DISTINCT media_type) = 1
),
products AS (
    SELECT advertiser_id, media_type, product, isoyear(report_date)::INT AS iso_year,
           sum(cost)::DOUBLE / sum(impressions) * 1000 AS cpm, sum(impressions)::DOUBLE AS shown, sum(cost)::DOUBLE AS cost
    FROM ad_delivery JOIN lookup USING (product)
    WHERE cost IS NOT NULL AND impressions > 0
    GROUP BY ALL
),
years AS (
    SELECT advertiser_id, media_type, iso_year, sum(shown) AS shown, sum(cost) / sum(shown) * 1000 AS cpm
    FROM products GROUP BY ALL
),
pairs AS (
    SELECT y.advertiser_id, y.media_type, y.iso_year, y.cpm, y.shown, p.cpm AS previous_cpm, p.shown AS previous_shown
    FROM years y JOIN years p ON p.advertiser_id = y.advertiser_id AND p.media_type = y.media_type
                             AND p.iso_year = y.iso_year - 1
),
bought AS (SELECT DISTINCT advertiser_id, media_type, product FROM products),
compared AS (
    SELECT t.*, coalesce(a.cpm, b.cpm) AS price, coalesce(b.cpm, a.cpm) AS old_price,
           coalesce(a.shown, 0) / t.shown AS share, coalesce(b.shown, 0) / t.previous_shown AS old_share
    FROM pairs t JOIN bought USING (advertiser_id, media_type)
    LEFT JOIN products a ON a.advertiser_id = t.advertiser_id AND a.media_type = t.media_type
                        AND a.product = bought.product AND a.iso_year = t.iso_year
    LEFT JOIN products b ON b.advertiser_id = t.advertiser_id AND b.media_type = t.media_type
                        AND b.product = bought.product AND b.iso_year = t.iso_year - 1
    WHERE a.product IS NOT NULL OR b.product IS NOT NULL
)
SELECT advertiser_id, media_type, iso_year, any_value(cpm) AS cpm, any_value(previous_cpm) AS previous_cpm,
       sum((share + old_share) / 2 * (price - old_price)) AS price_effect,
       sum((price + old_price) / 2 * (share - old_share)) AS mix_effect
FROM compared GROUP BY advertiser_id, media_type, iso_year
