WITH v AS (
  SELECT l.*, e.exported_at,
         row_number() OVER (PARTITION BY l.id ORDER BY e.exported_at DESC, l.byte_offset DESC, l.file_id DESC) AS rn
  FROM landings AS l JOIN export_files AS e USING (file_id)
  WHERE l.id IS NOT NULL AND l.n_fields >= 7
), fields AS (
  SELECT id, line_id, rn, unnest(['name', 'nametype', 'recclass', 'mass (g)', 'fall', 'year', 'position']) AS field,
         unnest([name, nametype, recclass, CASE WHEN mass_g IS NOT NULL THEN raw_mass END, fall, year,
                 CASE WHEN reclat IS NOT NULL AND reclong IS NOT NULL THEN raw_reclat || ', ' || raw_reclong END]) AS value
  FROM v
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY id, field ORDER BY rn) AS of_field FROM fields WHERE value IS NOT NULL
)
SELECT id, field, value, line_id FROM newest WHERE of_field = 1 AND rn > 1
