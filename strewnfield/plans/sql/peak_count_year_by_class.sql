SELECT recclass, year, n FROM (
  SELECT recclass, year, n, row_number() OVER (PARTITION BY recclass ORDER BY n DESC, year) AS rn
  FROM (SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, year, count(*) AS n FROM landings WHERE year IS NOT NULL GROUP BY 1, 2) AS c
) AS r WHERE rn = 1
