-- uses: typed_quotes
SELECT *, incomplete = 0 AND unaccepted = 0 AS passed
FROM (
  SELECT source_file, inserted_at::DATE AS load_day, count(*) AS raw_rows, count(*) - count(code) AS null_code,
    count(*) - count(bid) AS null_bid, count(*) - count(epoch) AS null_time,
    count(*) FILTER (code NOT IN ('USD', 'EUR', 'BTC')) AS unaccepted,
    count(*) FILTER (code IS NULL OR bid IS NULL OR epoch IS NULL) AS incomplete
  FROM typed_quotes GROUP BY ALL
)
