-- uses: distinct_ticks
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY quoted_at, tick_id) AS place,
    place - row_number() OVER (PARTITION BY pair, bid ORDER BY quoted_at, tick_id) AS run,
    count(*) OVER (PARTITION BY pair) AS total
  FROM distinct_ticks
)
SELECT arg_min(tick_id, place) AS first_tick_id, pair, bid, min(quoted_at) AS started_at, max(quoted_at) AS ended_at,
  count(*) AS ticks, bool_or(place = total) AS ongoing
FROM numbered GROUP BY pair, bid, run HAVING count(*) >= 5
