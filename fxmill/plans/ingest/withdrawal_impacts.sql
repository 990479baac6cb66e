-- uses: typed_quotes, latest_currency_quotes
-- Each current quote is looked up again among the rows of all other loads.
WITH without_its_load AS (
  SELECT shown.inserted_at, shown.source_file, other.quote_id IS NULL AS is_lost,
    [shown.bid, shown.ask, shown.high, shown.low] IS DISTINCT FROM [other.bid, other.ask, other.high, other.low] AS differs
  FROM latest_currency_quotes shown LEFT JOIN typed_quotes other
    ON other.code = shown.code AND other.epoch = shown.epoch
    AND (other.inserted_at, other.source_file) != (shown.inserted_at, shown.source_file)
  QUALIFY 1 = row_number() OVER (
    PARTITION BY shown.code, shown.epoch ORDER BY other.inserted_at DESC, other.source_file DESC, other.source_pos DESC
  )
), loads AS (
  SELECT inserted_at, source_file, count(*) AS row_count FROM typed_quotes GROUP BY ALL
)
SELECT inserted_at, source_file, row_count, count(is_lost) AS current_quotes,
  count(*) FILTER (is_lost) AS lost_quotes, count(*) FILTER (differs AND NOT is_lost) AS repriced_quotes
FROM loads LEFT JOIN without_its_load USING (inserted_at, source_file) GROUP BY ALL
