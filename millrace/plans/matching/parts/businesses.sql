-- Both sides with their text, their attributes as a list and as JSON, and their embedding if it is usable.
SELECT
    *,
    [name, street, city, postcode, phone] AS attributes,
    array_to_string(list_transform(attributes, lambda value: coalesce(value, '')), ' | ') AS combined,
    to_json({name: name, street: street, city: city, postcode: postcode, phone: phone})::VARCHAR AS metadata,
    CASE WHEN len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        THEN embedding::DOUBLE[] END AS vector,
    greatest(sqrt(list_sum(list_transform(vector, lambda x: x * x))), 1e-100) AS norm
FROM (
    SELECT 'unresolved' AS side, record_id AS doc_id, * FROM unresolved_records
    UNION ALL BY NAME
    SELECT 'resolved' AS side, entity_id AS doc_id, * FROM resolved_entities
)
