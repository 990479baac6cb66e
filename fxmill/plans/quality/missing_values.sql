-- uses: typed_quotes
SELECT inserted_at, source_file, source_pos, column_name,
  CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'no_object'
    WHEN NOT json_exists(doc, path) THEN 'absent'
    WHEN json_type(doc, path) = 'NULL' THEN 'null'
    ELSE 'junk'
  END AS cause
FROM (
  SELECT *, 'currency_code' AS column_name, '$.code' AS path FROM typed_quotes WHERE code IS NULL
  UNION ALL SELECT *, 'bid', '$.bid' FROM typed_quotes WHERE bid IS NULL
  UNION ALL SELECT *, 'quoted_at', '$.timestamp' FROM typed_quotes WHERE quoted_at IS NULL
)
