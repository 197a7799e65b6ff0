-- uses: pair_labels
-- Without the learned confidence_score and predicted.
SELECT * FROM pair_labels SEMI JOIN unresolved_records USING (record_id) SEMI JOIN resolved_entities USING (entity_id)
