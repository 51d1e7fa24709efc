WITH split AS (
  SELECT file_id,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS u
  FROM landing_lines
), kinds AS (
  SELECT file_id,
         coalesce(list_max(list_transform(u, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0) AS n_fields,
         u[1] IS NOT DISTINCT FROM 'name' AND u[5] IS NOT DISTINCT FROM 'mass (g)' AS is_header
  FROM split
), per_file AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE is_header) AS n_headers,
         count(*) FILTER (WHERE n_fields = 0) AS n_blank,
         count(*) FILTER (WHERE NOT is_header AND n_fields > 0 AND n_fields < 7) AS n_short
  FROM kinds GROUP BY file_id
), bad AS (
  SELECT file_id, count(*) AS n_bad_mass FROM landings WHERE raw_mass IS NOT NULL AND mass_g IS NULL GROUP BY file_id
)
SELECT e.file_id, e.file_name, coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_headers, 0) AS n_headers,
       coalesce(p.n_blank, 0) AS n_blank, coalesce(p.n_short, 0) AS n_short, coalesce(b.n_bad_mass, 0) AS n_bad_mass
FROM export_files AS e LEFT JOIN per_file AS p USING (file_id) LEFT JOIN bad AS b USING (file_id)
