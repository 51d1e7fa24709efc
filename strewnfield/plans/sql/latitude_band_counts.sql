SELECT CAST(least(floor(reclat / 10) * 10, 80) AS INTEGER) AS band, fall, count(*) AS n
FROM landings WHERE reclat BETWEEN -90 AND 90 GROUP BY 1, 2
