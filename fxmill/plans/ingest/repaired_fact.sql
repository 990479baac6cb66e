-- uses: typed_quotes, landed_quotes
WITH deliveries AS (
  SELECT code, epoch, bid, inserted_at, source_file, source_pos FROM typed_quotes
  UNION ALL
  SELECT code, epoch, bid, TIMESTAMP 'infinity', file_name, position FROM landed_quotes
), remaining AS (
  FROM deliveries QUALIFY count(DISTINCT code) OVER (PARTITION BY inserted_at, source_file) <= 1
), kept AS (
  FROM remaining WHERE code IS NOT NULL AND epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, epoch ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
)
SELECT code AS currency_code, make_timestamp(epoch * 1000000) AS quoted_at, source_file, source_pos, bid,
  avg(bid) OVER (PARTITION BY code ORDER BY epoch ROWS 6 PRECEDING) AS bid_ma7
FROM kept
