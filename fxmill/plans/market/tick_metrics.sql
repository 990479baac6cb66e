SELECT *, lag(bid) OVER series AS prev_bid, step_change(bid, prev_bid) AS bid_pct_change,
  avg(bid) OVER (series ROWS 6 PRECEDING) AS bid_ma7
FROM (
  SELECT DISTINCT tick_id, pair, quoted_at, CASE WHEN isfinite(bid) THEN bid END AS bid
  FROM quote_ticks WHERE pair IS NOT NULL AND quoted_at IS NOT NULL
)
WINDOW series AS (PARTITION BY pair ORDER BY quoted_at, tick_id)
