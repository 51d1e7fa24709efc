WITH s AS (SELECT name, count(*) AS n FROM landings WHERE name IS NOT NULL GROUP BY name)
SELECT nfc_normalize(name) AS name_nfc, count(*) AS n_spellings, sum(n) AS n_records
FROM s GROUP BY 1 HAVING count(*) >= 2
