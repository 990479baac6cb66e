-- uses: latest_pair_quotes
SELECT code, codein, quoted_at, bid, lag(bid) OVER series AS prev_bid, step_change(bid, prev_bid) AS bid_pct_change,
  avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7, ask, high, low
FROM latest_pair_quotes WINDOW series AS (PARTITION BY code, codein ORDER BY quoted_at)
