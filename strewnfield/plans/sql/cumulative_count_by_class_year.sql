SELECT recclass, year, n,
       sum(n) OVER (PARTITION BY recclass ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n
FROM (SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, year, count(*) AS n FROM landings WHERE year IS NOT NULL GROUP BY 1, 2) AS c
