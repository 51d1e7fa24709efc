SELECT line_id, 'mass (g)' AS field, raw_mass AS raw_value FROM landings
WHERE raw_mass IS NOT NULL AND mass_g IS NULL
UNION ALL
SELECT line_id, 'reclat', raw_reclat FROM landings WHERE raw_reclat IS NOT NULL AND reclat IS NULL
UNION ALL
SELECT line_id, 'reclong', raw_reclong FROM landings WHERE raw_reclong IS NOT NULL AND reclong IS NULL
