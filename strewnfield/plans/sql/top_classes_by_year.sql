WITH c AS (
  SELECT year, nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n FROM landings WHERE year IS NOT NULL GROUP BY 1, 2
)
SELECT year, class_rank, recclass, n FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, recclass) AS INTEGER) AS class_rank,
         recclass, n
  FROM c WHERE recclass IS NOT NULL
) AS r WHERE class_rank <= 3
