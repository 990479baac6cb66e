WITH silences AS (
  SELECT pair, received_at AS silent_from, lead(received_at) OVER (PARTITION BY pair ORDER BY received_at) AS resumed_at
  FROM (SELECT DISTINCT pair, received_at FROM quote_ticks WHERE pair IS NOT NULL)
)
SELECT *,
  (epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM quote_ticks))) - epoch_us(silent_from)) / 1e6
    AS silent_seconds
FROM silences WHERE silent_seconds > 72 * 3600
