-- The specs that each onboarding file gives for each environment.
WITH flows AS (
    SELECT file_path AS onboarding_file, unnest(json_extract(file_text, '$[*]')) AS flow
    FROM config_files
    WHERE file_path LIKE 'config/onboarding%'
),
layers AS (SELECT *, unnest(['bronze', 'silver']) AS layer FROM (SELECT *, unnest(['dev', 'prod']) AS env FROM flows)),
texts AS (
    SELECT
        *,
        (SELECT file_text FROM config_files WHERE file_path = (flow ->> '$.source_details.source_schema_path')) AS ddl,
        (SELECT file_text FROM config_files WHERE file_path = (flow ->> ('silver_transformation_json_' || env))) AS selections,
        (SELECT file_text FROM config_files
            WHERE file_path = (flow ->> (layer || '_data_quality_expectations_json_' || env))) AS checks
    FROM layers
)
SELECT
    onboarding_file,
    env,
    layer,
    flow ->> 'data_flow_id' AS data_flow_id,
    flow ->> 'data_flow_group' AS data_flow_group,
    CASE layer
        WHEN 'bronze' THEN flow ->> ('$.source_details.source_path_' || env)
        ELSE (flow ->> ('bronze_database_' || env)) || '.' || (flow ->> 'bronze_table')
    END AS source,
    (flow ->> (layer || '_database_' || env)) || '.' || (flow ->> (layer || '_table')) AS target,
    CASE layer WHEN 'bronze' THEN ddl END AS schema_ddl,
    CASE layer WHEN 'silver' THEN nullif(array_to_string(json_extract_string(
        list_filter(json_extract(selections, '$[*]'), lambda s: (s ->> 'target_table') = (flow ->> 'silver_table'))[1],
        '$.select_exp[*]'
    ), '; '), '') END AS select_exp,
    nullif(array_to_string(list_transform(
        list_sort(map_entries((checks -> 'expect_or_drop')::MAP(VARCHAR, VARCHAR))), lambda e: e.key || ': ' || e.value
    ), '; '), '') AS rules,
    CASE layer WHEN 'silver' THEN nullif(array_to_string(flow ->> '$.silver_cluster_by[*]', ','), '') END AS cluster_by
FROM texts
WHERE target IS NOT NULL
