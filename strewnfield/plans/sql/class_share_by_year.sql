SELECT year, recclass, n, n * 100.0 / sum(n) OVER (PARTITION BY year) AS pct FROM (
  SELECT year, nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n FROM landings WHERE year IS NOT NULL GROUP BY 1, 2
) AS c
