-- uses: distinct_ticks
SELECT pair, tick_id, quoted_at, bid, CASE WHEN isfinite(ask) THEN ask END AS ask,
  lead(bid) OVER newest_first AS prev_bid, max(received_at) OVER (PARTITION BY pair) AS last_received_at
FROM distinct_ticks WINDOW newest_first AS (PARTITION BY pair ORDER BY quoted_at DESC, tick_id DESC)
QUALIFY row_number() OVER newest_first = 1
