-- uses: typed_quotes
WITH days AS (
  SELECT today, unnest(range(first_load::TIMESTAMP, today::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT min(inserted_at)::DATE AS first_load, max(inserted_at)::DATE AS today FROM raw_quotes)
), missing AS (
  SELECT pair, day, (today - day + 1)::INTEGER AS reach
  FROM (SELECT DISTINCT pair FROM currency_pairs WHERE len(string_split(pair, '-')) = 2) listed, days
  WHERE isodow(day) <= 5
    AND day >= coalesce((SELECT min(first_day) FROM pair_starts WHERE pair_starts.pair = listed.pair), day)
    AND NOT EXISTS (FROM typed_quotes WHERE bid > 0 AND code || '-' || codein = pair AND quoted_at::DATE = day)
    AND NOT EXISTS (FROM market_holidays WHERE holiday = day AND currency = split_part(pair, '-', 1))
    AND NOT EXISTS (FROM market_holidays WHERE holiday = day AND currency = split_part(pair, '-', 2))
)
SELECT pair, count(*) AS missing_days, min(day) AS missing_since, count(*) FILTER (reach > 360) AS unreachable_days,
  max(reach) FILTER (reach <= 360) AS lookback, '/json/daily/' || pair || '/' || lookback AS request_path
FROM missing GROUP BY pair
