-- The model table unpivoted: one row per advertiser, ISO week and medium.
SELECT advertiser_id, year_week, medium, spend FROM (
UNPIVOT (
WITH svt AS (
    WITH lookup AS (
      SELECT product, MIN(media_type) AS media_type FROM product_media
      GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
    w AS (
      SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
             isoyear(d.report_date) AS iso_year,
             COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
      FROM ad_delivery d JOIN lookup l ON d.product = l.product
      WHERE l.media_type = 'Search'
      GROUP BY 1, 2, 3),
    wv AS (
      SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
             isoyear(d.report_date) AS iso_year,
             COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
      FROM ad_delivery d JOIN lookup l ON d.product = l.product
      WHERE l.media_type = 'WebTV'
      GROUP BY 1, 2, 3),
    sa AS (
      SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
      FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
                   SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
            FROM w)),
    va AS (
      SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
      FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
                   SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
            FROM wv)),
    t AS (
      SELECT advertiser_id, (isoyear(week_start + 7) * 100 + week(week_start + 7))::INTEGER AS year_week,
             COALESCE(SUM(CASE WHEN regexp_full_match(regexp_replace(interest, '^\s+|\s+$', '', 'g'),
                                  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(interest, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0)::DOUBLE AS trend_index, COUNT(*)::BIGINT AS rows
      FROM search_trend GROUP BY 1, 2),
    n AS (
      SELECT *, CASE WHEN COUNT(adjusted) OVER (PARTITION BY advertiser_id, iso_year)
                          = COUNT(*) OVER (PARTITION BY advertiser_id, iso_year)
                     THEN SUM(adjusted) OVER (PARTITION BY advertiser_id, iso_year) END AS yadj
      FROM (SELECT a.*, t.trend_index,
                   CASE WHEN t.trend_index = 0 THEN NULL ELSE a.distributed / t.trend_index END AS adjusted
            FROM sa a LEFT JOIN t USING (advertiser_id, year_week))),
    spine AS (
      SELECT a.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
      FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) a
      CROSS JOIN (SELECT CAST(range AS DATE) AS d
                  FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2021-10-26', INTERVAL 7 DAY)) r)
    SELECT s.advertiser_id, s.year_week,
           COALESCE(n.cost::DOUBLE, 0) AS search_original,
           COALESCE(n.distributed, 0) AS search_distributed,
           COALESCE(CASE WHEN n.yadj = 0 THEN NULL ELSE n.adjusted * n.s / n.yadj END, 0) AS search_trend_neutral,
           COALESCE(va.cost::DOUBLE, 0) AS video_original,
           COALESCE(va.distributed, 0) AS video_distributed
    FROM spine s
    LEFT JOIN n USING (advertiser_id, year_week)
    LEFT JOIN va USING (advertiser_id, year_week)
),
dsp AS (
    WITH lookup AS (
      SELECT product, MIN(media_type) AS media_type FROM product_media
      GROUP BY product HAVING COUNT(DISTINCT media_type) = 1),
    w AS (
      SELECT d.advertiser_id, (isoyear(d.report_date) * 100 + week(d.report_date))::INTEGER AS year_week,
             isoyear(d.report_date) AS iso_year,
             COALESCE(SUM(d.cost), 0) AS cost, COALESCE(SUM(d.impressions), 0)::BIGINT AS impressions
      FROM ad_delivery d JOIN lookup l ON d.product = l.product
      WHERE l.media_type = 'Display'
      GROUP BY 1, 2, 3),
    da AS (
      SELECT *, CASE WHEN i = 0 THEN NULL ELSE impressions::DOUBLE / i::DOUBLE * s END AS distributed
      FROM (SELECT *, SUM(cost) OVER (PARTITION BY advertiser_id, iso_year)::DOUBLE AS s,
                   SUM(impressions) OVER (PARTITION BY advertiser_id, iso_year) AS i
            FROM w)),
    spine AS (
      SELECT a.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
      FROM (SELECT DISTINCT advertiser_id FROM ad_delivery) a
      CROSS JOIN (SELECT CAST(range AS DATE) AS d
                  FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2021-10-26', INTERVAL 7 DAY)) r)
    SELECT s.advertiser_id, s.year_week,
           COALESCE(da.cost::DOUBLE, 0) AS display_original,
           COALESCE(da.distributed, 0) AS display_distributed
    FROM spine s LEFT JOIN da USING (advertiser_id, year_week)
),
bk AS (
  SELECT advertiser_id, year_week, SUM(weekly_investment) AS booked FROM (
    WITH b AS (
      SELECT *, (date_diff('day', start_date, end_date) + 1)::INTEGER AS n
      FROM campaign_bookings WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
    d AS (
      SELECT booking_id, advertiser_id, channel, sub_channel, category, n AS days, day_index::INTEGER AS day_index,
             (insert_date + day_index::INTEGER) AS day, net_cost::DOUBLE / n AS daily_cost
      FROM (SELECT *, unnest(range(n)) AS day_index FROM b WHERE n > 0))
    SELECT advertiser_id, (isoyear(day) * 100 + week(day))::INTEGER AS year_week, channel, sub_channel, category,
           COALESCE(SUM(daily_cost), 0)::DOUBLE AS weekly_investment
    FROM d GROUP BY 1, 2, 3, 4, 5
  ) GROUP BY 1, 2),
pl AS (
  SELECT advertiser_id, year_week, SUM(distributed) AS planned FROM (
    WITH p AS (
      SELECT *,
             CASE WHEN COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false) THEN TRY_CAST(substr(week_label, 3, 4) AS INTEGER) END AS year,
             CASE WHEN COALESCE((regexp_full_match(week_label, '[0-9]{6}') AND TRY_CAST(substr(week_label, 1, 2) AS INTEGER) BETWEEN 1 AND 53), false)
                  THEN (TRY_CAST(substr(week_label, 3, 4) AS INTEGER) * 100
                        + TRY_CAST(substr(week_label, 1, 2) AS INTEGER))::INTEGER END AS year_week,
             CASE WHEN regexp_full_match(regexp_replace(trp30, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(trp30, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS trp_value
      FROM media_plan_weekly), a AS (SELECT * FROM p WHERE year_week IS NOT NULL AND media_type <> 'Mobil'), g AS (
      SELECT advertiser_id, year, media_type, media, year_week, category, sub_channel,
             SUM(spend) AS spend, SUM(trp_value) AS trp
      FROM a GROUP BY ALL),
    gy AS (
      SELECT *, SUM(spend) OVER (PARTITION BY advertiser_id, year, media_type)::DOUBLE AS ys,
                SUM(trp) OVER (PARTITION BY advertiser_id, year, media_type) AS yt
      FROM g),
    gd AS (SELECT *, CASE WHEN yt = 0 THEN NULL ELSE trp / yt * ys END AS distributed FROM gy),
    lc AS (
      SELECT advertiser_id, year_week, category, sub_channel,
             CASE WHEN COUNT(distributed) = COUNT(*) THEN SUM(distributed) END AS distributed
      FROM gd GROUP BY 1, 2, 3, 4)
    SELECT * FROM lc
  ) GROUP BY 1, 2),
adv AS (
  SELECT advertiser_id FROM ad_delivery UNION SELECT advertiser_id FROM campaign_bookings
  UNION SELECT advertiser_id FROM media_plan_weekly),
spine AS (
  SELECT a.advertiser_id, (isoyear(d) * 100 + week(d))::INTEGER AS year_week
  FROM adv a CROSS JOIN (SELECT CAST(range AS DATE) AS d
                         FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2021-10-26', INTERVAL 7 DAY)) r)
SELECT s.advertiser_id, s.year_week,
       COALESCE(svt.search_trend_neutral, 0)::DOUBLE AS search,
       COALESCE(svt.video_distributed, 0)::DOUBLE AS video,
       COALESCE(dsp.display_distributed, 0)::DOUBLE AS display,
       COALESCE(bk.booked, 0)::DOUBLE AS booked,
       COALESCE(pl.planned, 0)::DOUBLE AS planned
FROM spine s
LEFT JOIN svt USING (advertiser_id, year_week)
LEFT JOIN dsp USING (advertiser_id, year_week)
LEFT JOIN bk USING (advertiser_id, year_week)
LEFT JOIN pl USING (advertiser_id, year_week)
) ON search, video, display, booked, planned INTO NAME medium VALUE spend)
