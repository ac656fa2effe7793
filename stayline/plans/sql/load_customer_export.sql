WITH {{export_records}}
SELECT * EXCLUDE (file_name, line_no, line_id) FROM loaded
