SELECT source_file, line_number, count(*) AS n_rows FROM quarantine_log GROUP BY source_file, line_number
HAVING count(*) > 1 OR source_file IS NULL OR line_number IS NULL
