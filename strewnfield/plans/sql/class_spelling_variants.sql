WITH s AS (
  SELECT recclass, count(*) AS n FROM landings WHERE n_fields >= 4 AND recclass IS NOT NULL GROUP BY recclass
)
SELECT class_key, count(*) AS n_spellings, sum(n) AS n_records FROM (
  SELECT lower(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS class_key, n FROM s
) AS k WHERE class_key <> '' GROUP BY class_key HAVING count(*) >= 2
