WITH v AS (
  SELECT l.*, e.exported_at,
         row_number() OVER (PARTITION BY l.id ORDER BY e.exported_at DESC, l.byte_offset DESC, l.file_id DESC) AS rn
  FROM landings AS l JOIN export_files AS e USING (file_id)
  WHERE l.id IS NOT NULL AND l.n_fields >= 7
), pairs AS (
  SELECT id, line_id, exported_at, raw_fields AS later, lag(raw_fields) OVER (PARTITION BY id ORDER BY rn DESC) AS earlier FROM v
), fields AS (
  SELECT *, unnest(['name', 'nametype', 'recclass', 'mass (g)', 'fall', 'year', 'reclat', 'reclong', 'GeoLocation']) AS field,
         unnest([1, 3, 4, 5, 6, 7, 8, 9, 10]) AS i
  FROM pairs WHERE earlier IS NOT NULL
)
SELECT id, line_id, exported_at, field, earlier[i] AS old_value, later[i] AS new_value
FROM fields WHERE earlier[i] IS DISTINCT FROM later[i]
