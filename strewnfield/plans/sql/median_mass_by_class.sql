WITH m AS (
  SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, mass_g FROM landings WHERE mass_g IS NOT NULL
), r AS (
  SELECT recclass, mass_g, row_number() OVER (PARTITION BY recclass ORDER BY mass_g) AS rn,
         count(*) OVER (PARTITION BY recclass) AS k
  FROM m
)
SELECT recclass, k AS n_mass, mass_g AS median_mass_g FROM r WHERE rn = CAST(ceil(k / 2.0) AS BIGINT)
