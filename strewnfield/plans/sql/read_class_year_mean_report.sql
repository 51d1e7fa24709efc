WITH t AS (
  SELECT line_id, run_id, line, strpos(line, chr(9)) AS pos FROM report_lines WHERE report = 'class_year_means'
), kv AS (
  SELECT line_id, run_id, substr(line, 1, pos - 1) AS k, substr(line, pos + 1) AS v FROM t WHERE pos > 0
), parts AS (
  SELECT line_id, run_id, regexp_extract(k, '^(.*)_([^_]*)$', 1) AS c, regexp_extract(k, '^(.*)_([^_]*)$', 2) AS y,
         CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS val
  FROM kv WHERE contains(k, '_')
)
SELECT line_id, run_id,
       nullif(CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"') THEN c[2:length(c) - 1] ELSE c END, '') AS recclass,
       nullif(y, '') AS year, val AS avg_mass_g
FROM parts WHERE val IS NOT NULL AND isfinite(val)
