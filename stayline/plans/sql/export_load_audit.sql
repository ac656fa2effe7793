WITH {{export_records}}
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(*) FILTER (status = 'malformed') AS malformed_lines,
    count(*) FILTER (status = 'missing_id') AS missing_id_lines,
    count(*) FILTER (status = 'bad_number') AS bad_number_lines,
    count(*) FILTER (status = 'loaded') AS loaded_lines,
    count(*) FILTER (status = 'loaded' AND total_zeroed) AS zeroed_totals
FROM export_records
GROUP BY file_name
