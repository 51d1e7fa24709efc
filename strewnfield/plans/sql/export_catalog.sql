WITH v AS (
  SELECT l.*, e.exported_at,
         row_number() OVER (PARTITION BY l.id ORDER BY e.exported_at DESC, l.byte_offset DESC, l.file_id DESC) AS rn
  FROM landings AS l JOIN export_files AS e USING (file_id)
  WHERE l.id IS NOT NULL AND l.n_fields >= 7
), lines AS (
  SELECT id, array_to_string(list_transform(range(1, 11), lambda i: coalesce(
           CASE WHEN regexp_matches(raw_fields[i], '[,"]') THEN '"' || replace(raw_fields[i], '"', '""') || '"' ELSE raw_fields[i] END, '')), ',') AS line
  FROM v WHERE rn = 1
)
SELECT 1 AS line_no, 'name,id,nametype,recclass,mass (g),fall,year,reclat,reclong,GeoLocation' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY id), line FROM lines
