-- uses: priced_quotes, distinct_ticks
WITH instants AS (
  SELECT * FROM distinct_ticks QUALIFY tick_id = max(tick_id) OVER (PARTITION BY pair, quoted_at)
)
SELECT code, codein, q.quoted_at, q.bid, tick_id, t.bid AS feed_bid, (q.bid - t.bid) / t.bid * 100 AS gap_pct,
  CASE
    WHEN tick_id IS NULL THEN 'no_tick'
    WHEN t.quoted_at < q.quoted_at - INTERVAL 6 HOUR THEN 'stale_tick'
    WHEN abs(gap_pct) > 5 THEN 'differs'
    ELSE 'agrees'
  END AS status
FROM priced_quotes q ASOF LEFT JOIN instants t ON t.pair = q.code || '-' || q.codein AND q.quoted_at >= t.quoted_at
