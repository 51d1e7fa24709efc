WITH t AS (
  SELECT line_id, run_id, file_name, line_no, line, strpos(line, chr(9)) AS pos FROM report_lines WHERE report = 'class_counts'
), kv AS (
  SELECT line_id, run_id, file_name, line_no, substr(line, 1, pos - 1) AS k, substr(line, pos + 1) AS v FROM t WHERE pos > 0
), totals AS (
  SELECT run_id, arg_min(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END, (file_name, line_no)) AS total
  FROM kv WHERE k = 'Total:' GROUP BY run_id
), rows AS (
  SELECT line_id, run_id,
         nullif(CASE WHEN length(k) >= 2 AND starts_with(k, '"') AND ends_with(k, '"') THEN k[2:length(k) - 1] ELSE k END, '') AS recclass,
         TRY_CAST(v AS BIGINT) AS n
  FROM kv WHERE k <> 'Total:' AND regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
)
SELECT r.line_id, r.run_id, r.recclass, CAST(r.n AS DOUBLE) / t.total * 100 AS pct
FROM rows AS r JOIN totals AS t USING (run_id) WHERE t.total IS NOT NULL AND t.total <> 0
