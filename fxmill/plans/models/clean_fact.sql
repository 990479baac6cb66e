-- uses: typed_quotes
WITH kept AS (
  SELECT * FROM typed_quotes WHERE code IN ('USD', 'EUR', 'BTC') AND epoch IS NOT NULL AND bid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY inserted_at DESC, source_file DESC, source_pos DESC) = 1
)
SELECT quote_id, code AS currency_code, bid, lag(bid) OVER series AS prev_bid,
  step_change(bid, prev_bid) AS bid_pct_change, avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7,
  ask, high, low, quoted_at
FROM kept WINDOW series AS (PARTITION BY code ORDER BY quoted_at)
