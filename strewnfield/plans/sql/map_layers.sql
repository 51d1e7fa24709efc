WITH v AS (
  SELECT l.*, e.exported_at,
         row_number() OVER (PARTITION BY l.id ORDER BY e.exported_at DESC, l.byte_offset DESC, l.file_id DESC) AS rn
  FROM landings AS l JOIN export_files AS e USING (file_id)
  WHERE l.id IS NOT NULL AND l.n_fields >= 7
), placed AS (
  SELECT id, mass_g, reclat, CASE WHEN reclong = 180 THEN -180 ELSE reclong END AS reclong
  FROM v WHERE rn = 1 AND abs(reclat) <= 90 AND abs(reclong) <= 180 AND NOT (reclat = 0 AND reclong = 0)
), cells AS (
  SELECT zoom::INTEGER AS zoom, least(floor((reclat + 90) / (180 / 2.0 ** zoom)), 2 ** zoom - 1)::BIGINT AS cell_row,
         floor((reclong + 180) / (180 / 2.0 ** zoom))::BIGINT AS cell_col, id, mass_g
  FROM placed, range(9) AS zooms(zoom)
)
SELECT zoom, cell_row, cell_col, count(*) AS n, first(id ORDER BY mass_g DESC, id) FILTER (WHERE mass_g IS NOT NULL) AS heaviest_id
FROM cells GROUP BY 1, 2, 3
