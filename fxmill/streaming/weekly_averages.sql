-- uses: distinct_ticks
SELECT pair, quoted_at::DATE + ahead AS end_day, count(*) AS ticks, avg(bid) AS mean_bid,
  min(bid) AS low_bid, max(bid) AS high_bid
FROM distinct_ticks, (SELECT unnest(range(7))::INTEGER AS ahead)
WHERE received_at <= quoted_at + INTERVAL 72 HOUR GROUP BY ALL
