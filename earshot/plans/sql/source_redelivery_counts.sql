SELECT source_file, count(*) FILTER (WHERE o.line IS NULL) AS added, count(*) FILTER (WHERE n.line IS NULL) AS removed,
       count(*) FILTER (WHERE n.line <> o.line) AS changed
FROM export_lines n FULL JOIN earlier_lines o USING (source_file, line_number)
WHERE source_file IN (SELECT source_file FROM earlier_lines) AND source_file IN (SELECT source_file FROM export_lines)
GROUP BY source_file
