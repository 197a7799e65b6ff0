-- uses: businesses
SELECT * EXCLUDE (record_id) FROM businesses WHERE side = 'resolved'
