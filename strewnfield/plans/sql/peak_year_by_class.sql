SELECT recclass, year, avg_mass_g
FROM (
  SELECT *, row_number() OVER (PARTITION BY recclass ORDER BY avg_mass_g DESC, year) AS rn
  FROM (
    SELECT recclass, year, avg(mass_g) AS avg_mass_g
    FROM landings WHERE n_fields >= 7 AND mass_g IS NOT NULL AND year IS NOT NULL
    GROUP BY recclass, year
  ) AS a
) AS r
WHERE rn = 1
