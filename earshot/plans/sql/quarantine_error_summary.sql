SELECT source_file, error_message, count(*) AS lines, count(*) FILTER (WHERE raw_json = '') AS empty_lines,
       min(line_number) AS first_line, max(line_number) AS last_line,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM quarantine_log GROUP BY source_file, error_message ORDER BY source_file, lines DESC, error_message
