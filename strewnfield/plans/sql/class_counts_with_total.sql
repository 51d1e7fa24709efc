SELECT recclass, grouping(recclass) = 1 AS is_total, count(*) AS n
FROM (
  SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass
  FROM landings WHERE n_fields >= 4 AND recclass IS NOT NULL
) AS c
GROUP BY ROLLUP (recclass)
HAVING count(*) > 0
