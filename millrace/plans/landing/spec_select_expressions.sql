-- uses: hazard_rows
SELECT OBJECTID, study, "zone", is_hazard, depth_m, hectares
FROM hazard_rows
WHERE results['known_zone'] AND results['positive_area'] AND results['valid_object_id']
