-- uses: typed_quotes
WITH kinds AS (
  SELECT inserted_at, source_file,
    CASE
      WHEN quote_id IS NULL THEN 'keyless'
      WHEN row_number() OVER deliveries = 1 THEN 'new'
      WHEN bid IS DISTINCT FROM lag(bid) OVER deliveries THEN 'changed'
      ELSE 'repeated'
    END AS kind
  FROM (SELECT DISTINCT inserted_at, source_file, source_pos, quote_id, bid FROM typed_quotes)
  WINDOW deliveries AS (PARTITION BY quote_id ORDER BY inserted_at, source_file, source_pos)
)
SELECT inserted_at, source_file, count(*) AS total_rows,
  count(*) FILTER (kind = 'keyless') AS keyless_rows, count(*) FILTER (kind = 'new') AS new_rows,
  count(*) FILTER (kind = 'changed') AS changed_rows, count(*) FILTER (kind = 'repeated') AS repeated_rows
FROM kinds GROUP BY ALL
