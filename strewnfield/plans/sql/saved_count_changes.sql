WITH lines AS (
  SELECT run_id, line, strpos(line, chr(9)) AS pos FROM report_lines WHERE report = 'class_counts'
), entries AS (
  SELECT run_id, substr(line, 1, pos - 1) AS k, TRY_CAST(substr(line, pos + 1) AS BIGINT) AS n
  FROM lines WHERE pos > 0 AND regexp_full_match(substr(line, pos + 1), '[+-]?[0-9]+')
), saved AS (
  SELECT run_id, CASE WHEN length(k) >= 2 AND starts_with(k, '"') AND ends_with(k, '"') THEN k[2:length(k) - 1] ELSE k END AS recclass, n
  FROM entries WHERE k <> 'Total:' AND n IS NOT NULL
), current AS (
  SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n
  FROM landings WHERE n_fields >= 4 AND recclass IS NOT NULL GROUP BY 1
), sides AS (
  SELECT run_id, nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, n AS saved_n, NULL AS current_n FROM saved
  UNION ALL
  SELECT run_id, recclass, NULL, n FROM (SELECT DISTINCT run_id FROM saved) AS runs, current
)
SELECT run_id, recclass, sum(saved_n)::BIGINT AS saved_n, sum(current_n)::BIGINT AS current_n
FROM sides GROUP BY 1, 2 HAVING sum(saved_n) IS DISTINCT FROM sum(current_n)
