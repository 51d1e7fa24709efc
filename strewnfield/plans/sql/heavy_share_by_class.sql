SELECT recclass, n_mass, n_heavy, n_heavy * 100.0 / n_mass AS pct_heavy FROM (
  SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n_mass, count(*) FILTER (WHERE mass_g > 1000) AS n_heavy
  FROM landings WHERE mass_g IS NOT NULL GROUP BY 1
) AS c
