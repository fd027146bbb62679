-- Per raw export file: header, separator, line count, parsed and rejected lines.
WITH h AS (
  SELECT file_name, line AS header, CASE WHEN contains(line, ';') THEN ';' ELSE ',' END AS sep
  FROM delivery_export_lines WHERE line_no = 1),
hn AS (
  SELECT *, CASE WHEN sep = ';' THEN list_transform(regexp_extract_all(';' || header, ';("(?:[^"]|"")*"|[^";][^;]*|)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) ELSE list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END AS names
  FROM h),
b AS (
  SELECT l.file_name, l.line_no, l.line, hn.header, hn.sep, hn.names,
         CASE WHEN hn.sep = ';' THEN
                CASE WHEN regexp_full_match(l.line, '(?:"(?:[^"]|"")*"|[^";][^;]*|)(?:;(?:"(?:[^"]|"")*"|[^";][^;]*|))*') THEN list_transform(regexp_extract_all(';' || l.line, ';("(?:[^"]|"")*"|[^";][^;]*|)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END
              ELSE
                CASE WHEN regexp_full_match(l.line, '(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*') THEN list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) END
         END AS fields
  FROM delivery_export_lines l JOIN hn ON l.file_name = hn.file_name
  WHERE l.line_no > 1),
v AS (
  SELECT *,
         CASE WHEN list_position(names, 'ReportDate') > 0 THEN fields[list_position(names, 'ReportDate')] END AS d_text,
         CASE WHEN list_position(names, 'Product') > 0 THEN fields[list_position(names, 'Product')] END AS product,
         CASE WHEN list_position(names, 'Cost') > 0 THEN fields[list_position(names, 'Cost')] END AS c_text,
         CASE WHEN list_position(names, 'Impressions') > 0 THEN fields[list_position(names, 'Impressions')] END AS i_text,
         CASE WHEN list_position(names, 'Account') > 0 THEN fields[list_position(names, 'Account')] END AS a_text
  FROM b),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(d_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(d_text, '%Y-%m-%d')::DATE
              WHEN regexp_full_match(d_text, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN TRY_STRPTIME(d_text, '%Y/%m/%d')::DATE END AS report_date,
         CASE WHEN c_text = 'NA' THEN NULL
              WHEN sep = ';' AND regexp_full_match(c_text, '[+-]?[0-9]+(,[0-9]+)?') THEN TRY_CAST(replace(c_text, ',', '.') AS DECIMAL(18,2))
              WHEN sep = ',' AND regexp_full_match(c_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c_text AS DECIMAL(18,2)) END AS cost,
         CASE WHEN i_text <> 'NA' AND regexp_full_match(i_text, '[+-]?[0-9]+') THEN TRY_CAST(i_text AS BIGINT) END AS impressions,
         CASE WHEN a_text <> 'NA' AND regexp_full_match(a_text, '[+-]?[0-9]+') THEN TRY_CAST(a_text AS BIGINT) END AS advertiser_id
  FROM v),
p AS (
  SELECT *,
         CASE WHEN line = '' THEN 'empty'
              WHEN line = header THEN 'header'
              WHEN fields IS NULL OR len(fields) <> len(names) THEN 'field_count'
              WHEN report_date IS NULL THEN 'bad_date'
              WHEN NOT ((c_text IS NULL OR c_text = 'NA' OR cost IS NOT NULL)
                        AND (i_text IS NULL OR i_text = 'NA' OR impressions IS NOT NULL)
                        AND (a_text IS NULL OR a_text = 'NA' OR advertiser_id IS NOT NULL)) THEN 'bad_number'
         END AS reason
  FROM t),
c AS (SELECT file_name, COUNT(*)::BIGINT AS lines FROM delivery_export_lines GROUP BY 1),
o AS (SELECT file_name, COUNT(*) FILTER (WHERE reason IS NULL)::BIGINT AS parsed,
             COUNT(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected
      FROM p GROUP BY 1)
SELECT c.file_name, h.header, h.sep AS separator, c.lines,
       COALESCE(o.parsed, 0)::BIGINT AS parsed, COALESCE(o.rejected, 0)::BIGINT AS rejected
FROM c LEFT JOIN h ON c.file_name = h.file_name LEFT JOIN o ON c.file_name = o.file_name
