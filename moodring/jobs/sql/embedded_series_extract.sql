WITH c AS (SELECT payload_id, panel, run_date, landed_at, body,
             CASE WHEN strpos(body, 'new Dygraph(') > 0 THEN substr(body, strpos(body, 'new Dygraph(') + 12) END AS after
      FROM feed_payloads WHERE source = 'chatter_page' AND body IS NOT NULL),
c2 AS (SELECT *, CASE WHEN strpos(after, '[[') > 0 THEN substr(after, strpos(after, '[[')) END AS rest FROM c),
c3 AS (SELECT *, CASE WHEN strpos(rest, ']]') > 0 THEN substr(rest, 1, strpos(rest, ']]') + 1) END AS chart FROM c2),
pts AS (SELECT payload_id, panel, run_date, landed_at,
               regexp_extract_all(chart, '\["(\d{4}/\d{2}/\d{2})",(\d+(?:\.\d+)?)\]', 1) AS ds, regexp_extract_all(chart, '\["(\d{4}/\d{2}/\d{2})",(\d+(?:\.\d+)?)\]', 2) AS ns
        FROM c3 WHERE chart IS NOT NULL),
rows AS (SELECT payload_id, panel, run_date, landed_at, i AS pos, ds[i] AS d, ns[i] AS n
         FROM (SELECT *, unnest(range(1, len(ds) + 1)) AS i FROM pts))
SELECT payload_id, panel, CAST(pos AS INTEGER) AS pos, try_strptime(d, '%Y/%m/%d')::DATE AS date, CAST(n AS DOUBLE) AS value
FROM rows
