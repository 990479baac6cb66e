-- uses: latest_currency_quotes
SELECT quote_id, code AS currency_code, bid, lag(bid) OVER series AS prev_bid,
  step_change(bid, prev_bid) AS bid_pct_change, avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7,
  ask, high, low, quoted_at
FROM latest_currency_quotes WINDOW series AS (PARTITION BY code ORDER BY quoted_at)
