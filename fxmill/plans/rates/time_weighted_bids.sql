-- uses: distinct_ticks
WITH spans AS (
  SELECT pair, bid, quoted_at,
    least(lead(quoted_at) OVER (PARTITION BY pair ORDER BY quoted_at, tick_id), quoted_at + INTERVAL 24 HOUR) AS ends_at
  FROM distinct_ticks
), parts AS (
  SELECT pair, bid, quoted_at::DATE + ahead AS day,
    epoch_us(least(ends_at, (day + 1)::TIMESTAMP)) - epoch_us(greatest(quoted_at, day::TIMESTAMP)) AS micros
  FROM spans, (VALUES (0), (1)) AS days(ahead)
)
SELECT pair, day, sum(micros) / 1e6 AS covered_seconds, sum(bid * micros) / sum(micros) AS weighted_bid
FROM parts WHERE micros > 0 GROUP BY ALL
