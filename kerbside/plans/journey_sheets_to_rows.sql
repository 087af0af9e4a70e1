-- Journey sheets unpivoted into time, date, duration and route rows.
WITH h AS (SELECT sheet_route, cells AS header FROM journey_sheets WHERE row_no = 0),
b AS (SELECT sheet_route, cells FROM journey_sheets WHERE row_no > 0 AND cells[1] IS NOT NULL AND cells[1] <> ''),
sx AS (SELECT b.sheet_route AS route, b.cells[1] AS time, h.header[i] AS hd, b.cells[i] AS cell FROM b JOIN h USING (sheet_route), LATERAL (SELECT unnest(range(2, len(h.header) + 1)) AS i) AS r),
sr AS (SELECT time, strftime(TRY_CAST('20' || substr(hd, 11, 2) || '-' || substr(hd, 8, 2) || '-' || substr(hd, 5, 2) AS DATE), '%Y-%m-%d') AS date, CASE WHEN cell IS NULL THEN '' WHEN cell = '-' THEN '00:00:00' ELSE cell END AS jt, route FROM sx WHERE regexp_full_match(hd, '[A-Za-z]{3} [0-9]{2}/[0-9]{2}/[0-9]{2}'))
SELECT time, date, jt, route FROM sr WHERE date IS NOT NULL
