-- uses: businesses
SELECT * EXCLUDE (entity_id) FROM businesses WHERE side = 'unresolved'
