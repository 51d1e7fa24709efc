SELECT id, count(*) AS n_lines,
       count(DISTINCT [raw_fields[1], raw_fields[2], raw_fields[3], raw_fields[4], raw_fields[5],
                       raw_fields[6], raw_fields[7], raw_fields[8], raw_fields[9], raw_fields[10]]) AS n_versions,
       count(DISTINCT file_id) AS n_files
FROM landings WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
