WITH names AS (
  SELECT file_name, count(*) AS n_deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM export_files GROUP BY file_name HAVING count(*) >= 2
), contents AS (
  SELECT e.file_name, e.file_id,
         coalesce(string_agg(DISTINCT CAST(l.byte_offset AS VARCHAR) || chr(1) || l.line, chr(2)
                             ORDER BY CAST(l.byte_offset AS VARCHAR) || chr(1) || l.line), '') AS content
  FROM export_files AS e JOIN names USING (file_name) LEFT JOIN landing_lines AS l ON l.file_id = e.file_id
  GROUP BY e.file_name, e.file_id
)
SELECT n.file_name, n.n_deliveries, n.first_received_at, n.last_received_at,
       (SELECT count(DISTINCT content) FROM contents AS c WHERE c.file_name = n.file_name) = 1 AS same_content
FROM names AS n
