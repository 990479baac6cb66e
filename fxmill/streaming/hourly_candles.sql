-- uses: distinct_ticks
SELECT pair, date_trunc('hour', quoted_at) AS hour_start, first(bid ORDER BY quoted_at, tick_id) AS open_bid,
  max(bid) AS high_bid, min(bid) AS low_bid, last(bid ORDER BY quoted_at, tick_id) AS close_bid, count(*) AS ticks
FROM distinct_ticks WHERE received_at <= quoted_at + INTERVAL 2 HOUR GROUP BY ALL
