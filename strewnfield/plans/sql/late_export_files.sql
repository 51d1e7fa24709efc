SELECT f.file_id, f.exported_at, f.received_at,
       CAST(floor((epoch_us(f.received_at) - epoch_us(f.exported_at)) / 1000000.0) AS BIGINT) AS delay_s,
       count(*) AS overtaken_by
FROM export_files AS f
JOIN export_files AS g ON g.exported_at > f.exported_at AND g.received_at < f.received_at
GROUP BY f.file_id, f.exported_at, f.received_at
