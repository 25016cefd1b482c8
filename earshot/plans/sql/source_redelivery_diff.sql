WITH new AS (SELECT * FROM export_lines WHERE source_file IN (SELECT source_file FROM earlier_lines)),
old AS (SELECT * FROM earlier_lines WHERE source_file IN (SELECT source_file FROM export_lines))
SELECT source_file, line_number,
       CASE WHEN old.line IS NULL THEN 'added' WHEN new.line IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.line AS earlier_line, new.line AS line,
       CASE WHEN old.line IS NOT NULL THEN (source_file, old.line) IN (SELECT (source_file, line) FROM new) END AS earlier_text_kept,
       CASE WHEN new.line IS NOT NULL THEN (source_file, new.line) IN (SELECT (source_file, line) FROM old) END AS new_text_known
FROM new FULL JOIN old USING (source_file, line_number)
WHERE new.line IS DISTINCT FROM old.line
