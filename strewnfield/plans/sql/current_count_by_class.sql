WITH v AS (
  SELECT l.*, e.exported_at,
         row_number() OVER (PARTITION BY l.id ORDER BY e.exported_at DESC, l.byte_offset DESC, l.file_id DESC) AS rn
  FROM landings AS l JOIN export_files AS e USING (file_id)
  WHERE l.id IS NOT NULL AND l.n_fields >= 7
)
SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n FROM v WHERE rn = 1 GROUP BY 1
