-- uses: businesses
SELECT side, doc_id, ('0x' || md5(token)[1:2])::INTEGER AS slot, count(*)::DOUBLE AS weight
FROM (SELECT side, doc_id, unnest(regexp_extract_all(lower(combined), '[\p{L}\p{N}]+')) AS token FROM businesses)
GROUP BY ALL
