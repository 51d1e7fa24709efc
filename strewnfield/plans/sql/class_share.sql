SELECT recclass, CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100 AS pct
FROM (
  SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass,
         count(*) AS n
  FROM landings WHERE n_fields >= 4 AND recclass IS NOT NULL GROUP BY 1
) AS c
