-- uses: daily_closes
WITH changes AS (
  SELECT day, pair, lag(close) OVER days AS prev_close, close AS close_bid,
    (close - prev_close) / prev_close * 100 AS change_pct
  FROM daily_closes WINDOW days AS (PARTITION BY pair ORDER BY day)
  QUALIFY day - lag(day) OVER days <= 7 AND change_pct <> 0
)
SELECT day, CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS side,
  (row_number() OVER (PARTITION BY day, change_pct > 0 ORDER BY abs(change_pct) DESC, pair))::INTEGER AS place,
  pair, prev_close, close_bid, change_pct
FROM changes QUALIFY place <= 10
