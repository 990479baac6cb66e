-- uses: typed_quotes
WITH objects AS (
  SELECT date_trunc('month', inserted_at)::DATE AS month, source_file, doc,
    count(*) OVER (PARTITION BY date_trunc('month', inserted_at)) AS month_rows
  FROM typed_quotes WHERE json_type(doc) = 'OBJECT'
), entries AS (
  SELECT month, source_file, month_rows, unnest(json_keys(doc)) AS key_name, unnest(json_type(doc, '$.*')) AS written_as
  FROM objects
), counts AS (
  SELECT month, key_name,
    CASE
      WHEN written_as = 'VARCHAR' THEN 'string'
      WHEN written_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
      ELSE lower(written_as)
    END AS json_type,
    count(*) AS raw_rows, count(*) / max(month_rows) AS share, count(DISTINCT source_file) AS files
  FROM entries GROUP BY ALL
)
SELECT *, month = min(month) OVER (PARTITION BY key_name, json_type) AS is_new,
  key_name IN ('code', 'high', 'low', 'varBid', 'pctChange', 'bid', 'ask', 'timestamp') AS staged
FROM counts
