-- uses: typed_quotes
SELECT inserted_at, source_file, source_pos, raw_data, junk_fields, count(*) AS copies
FROM (
  SELECT *, concat_ws(',',
    CASE WHEN code IS NULL AND json_type(doc, '$.code') <> 'NULL' THEN 'code' END,
    CASE WHEN high IS NULL AND json_type(doc, '$.high') <> 'NULL' THEN 'high' END,
    CASE WHEN low IS NULL AND json_type(doc, '$.low') <> 'NULL' THEN 'low' END,
    CASE WHEN bid_change IS NULL AND json_type(doc, '$.varBid') <> 'NULL' THEN 'varBid' END,
    CASE WHEN source_pct_change IS NULL AND json_type(doc, '$.pctChange') <> 'NULL' THEN 'pctChange' END,
    CASE WHEN bid IS NULL AND json_type(doc, '$.bid') <> 'NULL' THEN 'bid' END,
    CASE WHEN ask IS NULL AND json_type(doc, '$.ask') <> 'NULL' THEN 'ask' END,
    CASE WHEN epoch IS NULL AND json_type(doc, '$.timestamp') <> 'NULL' THEN 'timestamp' END
  ) AS junk_fields
  FROM typed_quotes
)
WHERE junk_fields <> '' GROUP BY ALL
