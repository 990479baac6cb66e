-- uses: distinct_ticks
SELECT pair, quoted_at::DATE AS day, first(bid ORDER BY quoted_at, tick_id) AS open_bid, max(bid) AS high_bid,
  min(bid) AS low_bid, last(bid ORDER BY quoted_at, tick_id) AS close_bid, count(*) AS ticks, avg(bid) AS mean_bid,
  avg(ask - bid) FILTER (isfinite(ask) AND ask >= bid) AS mean_spread
FROM distinct_ticks GROUP BY ALL
