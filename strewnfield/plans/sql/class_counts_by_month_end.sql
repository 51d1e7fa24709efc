WITH v AS (
  SELECT l.*, e.exported_at AT TIME ZONE 'UTC' AS exported
  FROM landings AS l JOIN export_files AS e USING (file_id)
  WHERE l.id IS NOT NULL AND l.n_fields >= 7
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(exported))::TIMESTAMP, date_trunc('month', max(exported))::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM v
), known AS (
  SELECT months.month, recclass,
         row_number() OVER (PARTITION BY months.month, id ORDER BY exported DESC, byte_offset DESC, file_id DESC) AS rn
  FROM months JOIN v ON v.exported < months.month + INTERVAL 1 MONTH
)
SELECT month::DATE AS month, nullif(regexp_replace(recclass, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS recclass, count(*) AS n
FROM known WHERE rn = 1 GROUP BY 1, 2
