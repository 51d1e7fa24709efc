SELECT recclass, mass_rank, line_id, id, name, mass_g FROM (
  SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass,
         CAST(row_number() OVER (PARTITION BY nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') ORDER BY mass_g DESC, line_id) AS INTEGER) AS mass_rank,
         line_id, id, name, mass_g
  FROM landings WHERE mass_g IS NOT NULL
) AS r WHERE mass_rank <= 5
