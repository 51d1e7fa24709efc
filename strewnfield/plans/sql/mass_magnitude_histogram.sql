WITH m AS (
  SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, mass_g, CAST(floor(log10(mass_g)) AS INTEGER) AS m0 FROM landings WHERE mass_g > 0
), m1 AS (
  SELECT recclass, mass_g, CASE WHEN pow(10.0, m0) > mass_g THEN m0 - 1 ELSE m0 END AS m1 FROM m
)
SELECT recclass, CASE WHEN pow(10.0, m1 + 1) <= mass_g THEN m1 + 1 ELSE m1 END AS magnitude, count(*) AS n
FROM m1 GROUP BY 1, 2
