-- uses: distinct_ticks
WITH aged AS (
  SELECT *, max(quoted_at) OVER (PARTITION BY pair) AS newest FROM distinct_ticks
), bids AS (
  SELECT pair, newest, last(bid ORDER BY quoted_at, tick_id) AS last_bid,
    last(bid ORDER BY quoted_at, tick_id) FILTER (quoted_at <= newest - INTERVAL 1 DAY) AS old_1,
    last(bid ORDER BY quoted_at, tick_id) FILTER (quoted_at <= newest - INTERVAL 7 DAY) AS old_7,
    last(bid ORDER BY quoted_at, tick_id) FILTER (quoted_at <= newest - INTERVAL 30 DAY) AS old_30,
    max(bid) FILTER (quoted_at > newest - INTERVAL 30 DAY) AS high_30d,
    min(bid) FILTER (quoted_at > newest - INTERVAL 30 DAY) AS low_30d
  FROM aged GROUP BY pair, newest
)
SELECT pair, newest AS quoted_at, last_bid AS bid, (last_bid - old_1) / old_1 * 100 AS change_1d,
  (last_bid - old_7) / old_7 * 100 AS change_7d, (last_bid - old_30) / old_30 * 100 AS change_30d, high_30d, low_30d
FROM bids
