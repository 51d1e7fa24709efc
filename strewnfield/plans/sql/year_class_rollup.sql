SELECT year, recclass,
       CAST(CASE grouping(year, recclass) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
       count(*) AS n
FROM landings WHERE n_fields >= 7 GROUP BY ROLLUP (year, recclass)
