SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass,
       count(*) FILTER (WHERE fall = 'Fell') AS n_fell,
       count(*) FILTER (WHERE fall = 'Found') AS n_found,
       count(*) FILTER (WHERE fall IS NULL OR fall NOT IN ('Fell', 'Found')) AS n_other
FROM landings WHERE n_fields >= 4 GROUP BY 1
