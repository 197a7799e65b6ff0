SELECT record_id, entity_id, avg(is_match::INTEGER) > 0.5 AS label
FROM (SELECT DISTINCT * FROM match_labels)
GROUP BY ALL
HAVING avg(is_match::INTEGER) <> 0.5
