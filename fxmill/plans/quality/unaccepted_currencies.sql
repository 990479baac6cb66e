-- uses: typed_quotes
SELECT code AS currency_code, count(*) AS raw_rows, count(DISTINCT epoch) AS quotes,
  count(DISTINCT source_file) AS files, min(quoted_at) AS first_quoted_at, max(quoted_at) AS last_quoted_at
FROM typed_quotes WHERE code NOT IN ('USD', 'EUR', 'BTC') GROUP BY code
