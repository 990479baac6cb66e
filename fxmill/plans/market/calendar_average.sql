-- uses: latest_currency_quotes
SELECT code AS currency_code, quoted_at, bid,
  count(bid) OVER seven_days AS window_bids, avg(bid) OVER seven_days AS bid_ma7d
FROM latest_currency_quotes
WINDOW seven_days AS (PARTITION BY code ORDER BY epoch // 86400 RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
