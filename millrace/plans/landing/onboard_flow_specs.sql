-- uses: flow_specs
SELECT * EXCLUDE (onboarding_file, env), 'v1' AS version, 'loader' AS author
FROM flow_specs
WHERE onboarding_file = 'config/onboarding.json' AND env = 'dev'
