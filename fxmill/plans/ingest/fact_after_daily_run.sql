-- uses: typed_quotes, landed_quotes
WITH deliveries AS (
  SELECT code, epoch, bid, inserted_at, source_file, source_pos FROM typed_quotes
  UNION ALL
  SELECT code, epoch, bid, TIMESTAMP 'infinity', file_name, position FROM landed_quotes
), kept AS (
  SELECT * FROM deliveries WHERE code IS NOT NULL AND epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, epoch ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
)
SELECT md5(code || '-' || epoch) AS quote_id, code AS currency_code, make_timestamp(epoch * 1000000) AS quoted_at, bid,
  lag(bid) OVER series AS prev_bid, step_change(bid, prev_bid) AS bid_pct_change,
  avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7
FROM kept WINDOW series AS (PARTITION BY code ORDER BY epoch)
