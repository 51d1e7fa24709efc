SELECT recclass, year, avg(mass_g) AS avg_mass_g
FROM landings WHERE n_fields >= 7 AND mass_g IS NOT NULL GROUP BY recclass, year
