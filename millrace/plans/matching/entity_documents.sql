-- uses: businesses
SELECT side, doc_id, combined, metadata FROM businesses
