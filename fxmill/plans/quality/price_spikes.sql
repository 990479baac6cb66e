-- uses: distinct_ticks
WITH placed AS (
  SELECT *, list_sort(list(bid) OVER (
    PARTITION BY pair ORDER BY quoted_at, tick_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
  )) AS around
  FROM distinct_ticks
)
SELECT tick_id, pair, quoted_at, bid,
  (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) / 2 AS local_median,
  bid / local_median AS ratio
FROM placed WHERE len(around) >= 4 AND (ratio > 1.1::DOUBLE OR ratio < 0.9::DOUBLE)
