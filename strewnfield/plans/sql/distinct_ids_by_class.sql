SELECT nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n_lines, count(DISTINCT id) AS n_ids
FROM landings WHERE n_fields >= 4 AND id IS NOT NULL GROUP BY 1
