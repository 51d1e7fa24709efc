WITH g AS (
  SELECT line_id, id, reclat, reclong, geolocation,
         regexp_extract(geolocation, '^\s*\(\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 1) AS lat_text,
         regexp_extract(geolocation, '^\s*\(\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 2) AS long_text
  FROM landings WHERE reclat IS NOT NULL AND reclong IS NOT NULL
), r AS (
  SELECT *, CASE WHEN geolocation IS NULL THEN 'missing'
                 WHEN lat_text = '' OR long_text = '' THEN 'unparsable'
                 WHEN abs(CAST(lat_text AS DOUBLE) - reclat) > 0.0001
                   OR abs(CAST(long_text AS DOUBLE) - reclong) > 0.0001 THEN 'differs' END AS reason
  FROM g
)
SELECT line_id, id, reclat, reclong, geolocation, reason FROM r WHERE reason IS NOT NULL
