SELECT line_id, name, id, raw_mass,
       CASE WHEN raw_mass IS NULL THEN 'missing' ELSE 'unparsable' END AS reason
FROM landings
WHERE mass_g IS NULL
