-- Typed landing records parsed from landing_lines: split at commas outside
-- double quotes, unquote, empty -> NULL, strict numbers, headers and blank
-- lines dropped.
SELECT line_id, file_id, byte_offset,
       f[1] AS name,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id,
       f[3] AS nametype,
       f[4] AS recclass,
       CASE WHEN isfinite(m) THEN m END AS mass_g,
       f[6] AS fall,
       f[7] AS year,
       CASE WHEN isfinite(la) THEN la END AS reclat,
       CASE WHEN isfinite(lo) THEN lo END AS reclong,
       f[10] AS geolocation,
       n_fields,
       f[5] AS raw_mass,
       f[8] AS raw_reclat,
       f[9] AS raw_reclong,
       f AS raw_fields
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(sm, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(sm AS DOUBLE) END AS m,
         CASE WHEN regexp_full_match(sla, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(sla AS DOUBLE) END AS la,
         CASE WHEN regexp_full_match(slo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(slo AS DOUBLE) END AS lo
  FROM (
    SELECT *,
           regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sm,
           regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sla,
           regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS slo
    FROM (
      SELECT line_id, file_id, byte_offset,
             list_transform(u, lambda x: nullif(x, '')) AS f,
             coalesce(list_max(list_transform(u, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)::INTEGER AS n_fields
      FROM (
        SELECT line_id, file_id, byte_offset,
               list_transform(
                 regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*"|")*)', 1),
                 lambda x: CASE WHEN regexp_full_match(x, '"([^"]|"")*"')
                                THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS u
        FROM landing_lines
      ) AS split
    ) AS fields
  ) AS stripped
) AS numbers
WHERE n_fields > 0
  AND NOT (f[1] IS NOT DISTINCT FROM 'name' AND f[5] IS NOT DISTINCT FROM 'mass (g)')
