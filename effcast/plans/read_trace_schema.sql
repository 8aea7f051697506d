SELECT field_number::INT AS field_number, content,
    trim(regexp_replace(lower(replace(content, '/', '')), '[^a-z0-9]+', '_', 'g'), '_') AS column_name
FROM trace_schema WHERE file_pattern = 'task_usage/part-?????-of-?????.csv.gz'
