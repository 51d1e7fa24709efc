WITH t AS (
  SELECT line_id, run_id, line, strpos(line, chr(9)) AS pos FROM report_lines WHERE report = 'class_counts'
), kv AS (
  SELECT line_id, run_id, substr(line, 1, pos - 1) AS k, substr(line, pos + 1) AS v FROM t WHERE pos > 0
)
SELECT line_id, run_id,
       nullif(CASE WHEN length(k) >= 2 AND starts_with(k, '"') AND ends_with(k, '"') THEN k[2:length(k) - 1] ELSE k END, '') AS recclass,
       TRY_CAST(v AS BIGINT) AS n
FROM kv WHERE k <> 'Total:' AND regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
