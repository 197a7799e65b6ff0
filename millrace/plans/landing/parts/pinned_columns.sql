WITH declarations AS (
    SELECT folder, unnest(string_split(file_text, ', ')) AS text, generate_subscripts(string_split(file_text, ', '), 1) AS place
    FROM (VALUES ('incoming/flood', 'flood'), ('incoming/panels', 'panels')) folders(folder, name)
    JOIN config_files ON file_path = 'config/ddl/' || name || '.ddl'
)
SELECT folder, place, trim(regexp_extract(text, '^(.*) ', 1), '`') AS column_name, split_part(text, ' ', -1) AS data_type
FROM declarations
