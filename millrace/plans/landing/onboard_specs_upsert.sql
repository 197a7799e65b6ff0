-- uses: flow_specs
SELECT * EXCLUDE (onboarding_file, env)
FROM flow_specs
JOIN (
    VALUES ('config/onboarding.json', 'v1', 'loader'), ('config/onboarding_update.json', 'v2', 'editor')
) runs(onboarding_file, version, author) USING (onboarding_file)
WHERE env = 'prod'
QUALIFY version = max(version) OVER (PARTITION BY layer, data_flow_id)
