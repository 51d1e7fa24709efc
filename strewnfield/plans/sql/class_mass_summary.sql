SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n, count(mass_g) AS n_mass, min(mass_g) AS min_mass_g,
       max(mass_g) AS max_mass_g, avg(mass_g) AS avg_mass_g, sum(mass_g) AS total_mass_g
FROM landings WHERE n_fields >= 4 GROUP BY 1
